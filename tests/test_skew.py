"""A match holding most of the change feed is split over several tasks, and the
ordered scans still give the exact per-edit results, checked against a plain
sequential computation. The feed is made up for the test."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from builders import Archive
from teamscore.operators import ledger as L
from teamscore.operators import settings as ST
from teamscore.operators import ordered
from teamscore.operators.ordered import SLICE, sliced
from teamscore.sources.schemas import MATCH_KEY

HOT = 3000


def _feed(seed=7):
    rnd = random.Random(seed)
    a = Archive().tournament(1, "BAM", 4).ledger(1, 1, 1, 0.5, None)
    values = [None, 0.0, 0.5, 1.0, -1.5, 2.0]
    cid = 0
    for rnd_no, tabl, count in [(1, 1, HOT), (1, 2, 5), (2, 1, 1)]:
        for _ in range(count):
            cid += 1
            a.change(cid, 1, rnd_no, tabl, rnd.choice(values), rnd.choice(values),
                     rnd.choice(values), rnd.choice(values[1:]),
                     by_engine=rnd.choice([False, None, True]), minutes=rnd.randrange(1, 50_000))
    return a


def _bam_delta(old, new):
    if pd.isna(new):
        return None
    return new - (0.0 if pd.isna(old) else old)


def _differs(x, y):
    if pd.isna(x) or pd.isna(y):
        return not (pd.isna(x) and pd.isna(y))
    return x != y


def _expected_history(rows: pd.DataFrame, prior: dict) -> dict:
    out = {}
    kept = rows[rows.by_engine.ne(True)].sort_values(["ts", "change_id"])
    for key, g in kept.groupby(MATCH_KEY, sort=False):
        h0, v0 = prior.get(key, (0.0, 0.0))
        h_null, v_null = h0 is None, v0 is None
        h, v = (h0 or 0.0), (v0 or 0.0)
        for r in g.itertuples():
            hd = _bam_delta(r.old_corrh, r.new_corrh)
            vd = _bam_delta(r.old_corrv, r.new_corrv)
            h_null, v_null = h_null or hd is None, v_null or vd is None
            h += hd or 0.0
            v += vd or 0.0
            out[r.change_id] = (None if h_null else h, None if v_null else v)
    return out


def test_hot_match_is_sliced(spark):
    t = _feed().tables(spark)
    s = sliced(t.changes, MATCH_KEY, ["ts", "change_id"])
    slices = s.where("rnd = 1 AND tabl = 1").select(SLICE).distinct().count()
    assert slices > 1


def test_history_of_a_hot_match(spark):
    a = _feed()
    t = a.tables(spark)
    got = {r["change_id"]: (r["h_adj_after"], r["v_adj_after"]) for r in
           L.ledger_history(t.changes, t.ledger, ST.valid_settings(t.tournaments)).collect()}
    rows = pd.DataFrame(a.rows["changes"], columns=[f.name for f in t.changes.schema.fields])
    want = _expected_history(rows, {(1, 1, 1): (0.5, None)})
    assert got.keys() == want.keys()
    for k in want:
        for g, w in zip(got[k], want[k]):
            assert (g is None and w is None) or abs(g - w) < 1e-9, (k, got[k], want[k])


def test_chain_gaps_of_a_hot_match(spark):
    a = _feed()
    t = a.tables(spark)
    got = {r["change_id"]: (r["prev_change_id"], r["h_gap"], r["v_gap"])
           for r in L.change_chain_gaps(t.changes).collect()}
    rows = pd.DataFrame(a.rows["changes"], columns=[f.name for f in t.changes.schema.fields])
    want = {}
    for _, g in rows.sort_values(["ts", "change_id"]).groupby(MATCH_KEY, sort=False):
        prev = None
        for r in g.itertuples():
            if prev is not None:
                hg, vg = _differs(r.old_corrh, prev.new_corrh), _differs(r.old_corrv, prev.new_corrv)
                if hg or vg:
                    want[r.change_id] = (prev.change_id, hg, vg)
            prev = r
    assert got == want


def test_a_pile_of_identical_rows(spark, scratch, out_dir):
    from pathlib import Path

    from teamscore.operators import boards as B
    from teamscore.plans import rescore

    copies = 20_000
    # one entered score repeated many times, made up for the test
    a = Archive().tournament(5, "IMP", 2).match(5)
    a.boards(5, [(420, 400), (100, 100)])
    for _ in range(copies - 1):
        a.score(5, 1, 1, 1, 1, 1, 420)
    t = a.tables(spark)
    kinds = {r["kind"]: r["rows"] for r in B.score_anomalies(t.scores).collect()}
    assert kinds == {"extra_rows": copies + 1, "repeated_row": copies + 1}
    path = a.write(spark, str(scratch / "archive-copies"))
    rescore.rescore_imp(spark, path).count()
    from teamscore.sources.publish import read_published

    assert read_published(spark, str(out_dir), "scores").count() == copies + 3


@pytest.mark.parametrize("long", [1_000_000, 100])
def test_ordered_scans_compute_their_input_once(spark, monkeypatch, long):
    """Two keys, one with many rows, scanned whole and in slices."""
    monkeypatch.setattr(ordered, "LONG", long)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(510).selectExpr("if(id < 500, 1, 2) as key", "id", "if(id = 7, null, cast(id as double)) as v")
    counted = lambda: rows.mapInPandas(count, rows.schema)
    sums = ordered.running_sums(counted(), ["key"], ["id"], ["v"]).collect()
    assert seen.value == 510
    start = {1: 0, 2: 500}
    assert {r.id: (r.v_sum, r.v_nulls) for r in sums} == {
        i: (float(sum(x for x in range(start[k], i + 1) if x != 7)), int(k == 1 and i >= 7)) for k in start for i in range(start[k], 500 if k == 1 else 510)}
    before = ordered.previous_row(counted(), ["key"], ["id"], ["id"]).collect()
    assert seen.value == 1020
    assert {r.id: (r.has_prev, r.prev_id) for r in before} == {i: (i not in (0, 500), None if i in (0, 500) else i - 1) for i in range(510)}
