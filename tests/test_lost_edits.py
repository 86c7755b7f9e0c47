"""Edits taken out of a feed are proposed again."""

from __future__ import annotations

from builders import Archive
from pyspark.sql import Window, functions as F

from teamscore.operators import ledger as L
from teamscore.operators import settings as ST
from teamscore.plans import ledger
from teamscore.sources.schemas import MATCH_KEY

VALUES = ["old_corrh", "new_corrh", "old_corrv", "new_corrv"]


def test_values_and_deltas_by_mode(spark, scratch):
    # Edits 2 and 3 of each match never reached the feed; edit 4 arrived twice. Tournament 3 has no mode.
    a = Archive().tournament(1, "IMP").tournament(2, "BAM").tournament(3, None)
    for t in (1, 2, 3):
        a.change(10 * t + 1, t, 1, 1, 0.0, None).change(10 * t + 4, t, 1, 1, -2.0, -3.0, 1.5, 1.5)
        a.change(10 * t + 4, t, 1, 1, -2.0, -3.0, 1.5, 1.5).change(10 * t + 5, t, 1, 1, -3.0, 0.0, 1.5, 1.5)
    got = ledger.lost_edits(spark, a.write(spark, str(scratch / "lost-edits"))).orderBy("tourn").collect()
    assert [(r.tourn, r.after_change_id, r.before_change_id) for r in got] == [(1, 11, 14), (2, 21, 24), (3, 31, 34)]
    assert {tuple(r[v] for v in VALUES) for r in got} == {(None, -2.0, 0.0, 1.5)}
    assert [(r.h_delta, r.v_delta) for r in got] == [(0.0, 1.5), (-2.0, 1.5), (None, None)]


def test_removed_edits_are_proposed_again(spark, data_dir):
    changes = L.distinct_changes(spark.read.parquet(str(data_dir / "sf0.01" / "changes.parquet")))
    valid = ST.valid_settings(spark.read.parquet(str(data_dir / "sf0.01" / "tournaments.parquet")))
    gone = F.pmod(F.xxhash64("change_id"), F.lit(10)) == 0
    order = Window.partitionBy(*MATCH_KEY).orderBy("ts", "change_id")
    links = [F.lag(f"new_{c}").over(order).eqNullSafe(F.col(f"old_{c}")) & F.lead(f"old_{c}").over(order).eqNullSafe(F.col(f"new_{c}"))
             for c in ("corrh", "corrv")]
    # Those that changed a value and lie between two edits that stay can be told from the rest of the feed.
    traced = changes.withColumns({"alone": ~F.lag(gone).over(order) & ~F.lead(gone).over(order), "linked": links[0] & links[1]}).where(gone).where(
        "alone and linked and not (old_corrh <=> new_corrh and old_corrv <=> new_corrv)")
    want = {tuple(r) for r in traced.select(*MATCH_KEY, *VALUES).collect()}
    before = {r.before_change_id for r in L.lost_edits(changes, valid).collect()}
    found = L.lost_edits(changes.where(~gone), valid).where(~F.col("before_change_id").isin(list(before)))
    got = {tuple(r) for r in found.select(*MATCH_KEY, *VALUES).collect()}
    assert len(want) > 50 and want <= got
    assert len(got) <= changes.where(gone).count()
