"""Publishing: a run replaces what it covers, all at once."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import Archive
from plain_scoring import match_points
from pyspark.sql import functions as F

import compare as C
from teamscore.plans import ledger, rescore
from teamscore.sources import publish as P


def archive(spark, scratch, name, modes):
    """Made-up tournaments 1, 2, ... of the given modes, each with one match."""
    a = Archive()
    for tourn, mode in enumerate(modes, start=1):
        a.tournament(tourn, mode, 4).match(tourn).boards(tourn, [(420, 430), (620, -100)])
    return a.write(spark, str(scratch / name))


def published(spark, out_dir, name):
    return P.read_published(spark, str(out_dir), name)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_match_points_are_those_worked_out_match_by_match(spark, data_dir, out_dir, name):
    path = str(data_dir / name)
    got = C.spark_rows(rescore.match_results(spark, path))
    assert got == match_points(path), C.diff(got, match_points(path))
    rescore.rescore_archive(spark, path)
    assert C.spark_rows(published(spark, out_dir, "results")) == got


@pytest.mark.parametrize("first, then", [("BAM", "IMP"), ("IMP", "BAM")])
def test_a_changed_mode_leaves_one_row_per_match(spark, out_dir, scratch, first, then):
    jobs = {"BAM": rescore.rescore_bam, "IMP": rescore.rescore_imp}
    old = archive(spark, scratch, f"old-{first}", ["BAM", "IMP", first])
    for job in jobs.values():
        job(spark, old)
    new = archive(spark, scratch, f"new-{first}", ["BAM", "IMP", then])
    jobs[then](spark, new)
    rows = {r["tourn"]: r["mode"] for r in published(spark, out_dir, "matches").collect()}
    assert rows == {1: "bam", 2: "imp", 3: then.lower()}
    assert published(spark, out_dir, "matches").count() == 3
    jobs[first](spark, new)
    assert published(spark, out_dir, "matches").count() == 3


def test_a_failed_write_leaves_every_output_as_it_was(spark, out_dir, scratch):
    path = archive(spark, scratch, "whole", ["BAM", "IMP"])
    rescore.archive_refresh(spark, path)
    names = ("matches", "results", "ledger", "rejections", "scores")
    before = {n: C.spark_rows(published(spark, out_dir, n)) for n in names}
    bad = published(spark, out_dir, "matches").withColumn("corrh", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        P.publish(spark, str(out_dir), {"ledger": published(spark, out_dir, "ledger").limit(0), "matches": bad})
    assert {n: C.spark_rows(published(spark, out_dir, n)) for n in names} == before


def test_one_tournament_leaves_the_others_untouched(spark, out_dir, scratch):
    rescore.rescore_archive(spark, archive(spark, scratch, "three", ["BAM", "IMP", "none"]))
    files = {p: p.read_bytes() for p in out_dir.rglob("*.parquet")}
    assert [r["tourn"] for r in published(spark, out_dir, "rejections").collect()] == [3]
    rescore.rescore_tournament(spark, archive(spark, scratch, "one", ["BAM", "IMP", "none"]), 1)
    assert all(p.read_bytes() == data for p, data in files.items())
    assert [r["tourn"] for r in published(spark, out_dir, "rejections").collect()] == [3]
    assert published(spark, out_dir, "matches").count() == 2
    rescore.rescore_tournament(spark, archive(spark, scratch, "gone", ["none", "IMP", "none"]), 1)
    assert [r["tourn"] for r in published(spark, out_dir, "matches").collect()] == [2]
    assert sorted(r["tourn"] for r in published(spark, out_dir, "rejections").collect()) == [1, 3]


def test_penalties_survive_and_count_once(spark, out_dir, scratch):
    a = Archive().tournament(1, "IMP", 4).match(1).boards(1, [(420, 430), (620, -100)])
    path = a.change(5, 1, 1, 1, 0.0, -1.0).write(spark, str(scratch / "penalty"))
    plain = rescore.match_results(spark, path).first()["home_points"]
    assert rescore.archive_refresh(spark, path).first()["home_points"] == plain - 1
    spark.conf.set(rescore.LEDGER_CONF, "published")
    try:
        rescore.rescore_tournament(spark, path, 1)
        assert published(spark, out_dir, "results").first()["home_points"] == plain - 1
        for _ in range(2):
            assert rescore.archive_refresh(spark, path).first()["home_points"] == plain - 1
    finally:
        spark.conf.unset(rescore.LEDGER_CONF)


def test_penalties_carry_over_to_every_later_run(spark, out_dir, scratch):
    a = Archive().tournament(1, "IMP", 4).match(1).boards(1, [(420, 430), (620, -100)]).ledger(1, 1, 1, 0.5, 0.0)
    path = a.change(5, 1, 1, 1, 0.0, -1.0).write(spark, str(scratch / "carried"))
    more = a.change(6, 1, 1, 1, -1.0, -3.0).write(spark, str(scratch / "one-more-edit"))
    spark.conf.set(rescore.LEDGER_CONF, "published")
    try:
        points = rescore.ledger_carryover(spark, path).first()["home_points"]
        rescore.rescore_tournament(spark, path, 1)
        assert published(spark, out_dir, "results").first()["home_points"] == points
        for _ in range(2):
            assert ledger.ledger_update(spark, more).first()["h_adj"] == 0.5 - 1 - 2
        rescore.rescore_tournament(spark, path, 1)
        assert published(spark, out_dir, "results").first()["home_points"] == points - 2
    finally:
        spark.conf.unset(rescore.LEDGER_CONF)


def test_incremental_runs_go_on_where_the_last_one_ended(spark, out_dir, scratch):
    a = Archive().tournament(1, "IMP", 4).match(1).boards(1, [(420, 430)])
    path = a.write(spark, str(scratch / "incremental"))
    spark.conf.set(rescore.LEDGER_CONF, "published")
    try:
        assert rescore.next_since(spark, path) == rescore.DEFAULT_SINCE
        assert rescore.rescore_incremental(spark, path, dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)).count() == 1
        assert rescore.next_since(spark, path) == dt.datetime(2020, 1, 1, 12, tzinfo=dt.timezone.utc) - rescore.LATENESS
        assert rescore.rescore_incremental(spark, path).count() == 1
    finally:
        spark.conf.unset(rescore.LEDGER_CONF)


def test_two_runs_in_a_row_equal_one(spark, data_dir, out_dir):
    path = str(data_dir / "sf0.001")
    columns = ["tourn", "rnd", "tabl", "mode", "home_points", "visitors_points"]
    want = C.spark_rows(rescore.archive_refresh(spark, path).select(columns))
    assert C.spark_rows(rescore.ledger_carryover(spark, path).select(columns)) == want


def test_incremental_run_covers_only_touched_tournaments(spark, data_dir, out_dir):
    path = str(data_dir / "sf0.001")
    since = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = rescore.rescore_incremental(spark, path, since)
    whole = rescore.refresh(spark, path, root=f"{out_dir}/whole").join(rows.select("tourn").distinct(), "tourn", "left_semi")
    assert C.spark_rows(rows) == C.spark_rows(rescore._refresh_rows(whole))
    state = published(spark, out_dir, "incremental_state").first()
    newest = rows.sparkSession.read.parquet(f"{path}/scores.parquet", f"{path}/scores.parquet").agg(F.max("entered_at")).first()[0]
    assert state["next_since"] <= newest


def test_ledger_update_publishes_the_ledger_and_rejections(spark, data_dir, out_dir):
    got = C.spark_rows(ledger.ledger_update(spark, str(data_dir / "odd")))
    assert C.spark_rows(published(spark, out_dir, "ledger")) == got
    assert published(spark, out_dir, "rejected_changes").where("by_engine").count() == 0
    assert published(spark, out_dir, "matches") is None


def test_anomalies_quarantine_unscorable_boards(spark, data_dir, out_dir):
    from teamscore.plans import audits

    path = str(data_dir / "odd")
    audits.score_anomalies(spark, path)
    assert published(spark, out_dir, "quarantine").count() == audits.quarantine_scores(spark, path).count() > 0
