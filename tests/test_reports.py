"""Reports and match updates on one small archive made up for the tests, with rows worked out by hand."""

import datetime as dt

import pytest
from builders import T0, Archive
from plain_scoring import read, valid_tournaments

import compare as C
from teamscore.plans import audits, rescore, scoring
from teamscore.streaming import ledger_stream


@pytest.fixture(scope="module")
def path(spark, scratch):
    a = Archive().tournament(1, "IMP", 2).tournament(2, " bam ", 2).tournament(3, None, 2)
    # A ten-point edge for the visitors and a difference of 5; segment 2 lacks a score.
    a.match(1, 1, 1).boards(1, [(420, 430), (100, 95)]).score(1, 1, 1, 2, 3, 1, 50).score(1, 1, 1, 2, 3, 2, None)
    a.match(1, 1, 2, vph=1.0)
    # Balances of 300 and 200: a lead of exactly a third. Its stored corrections are already right.
    a.match(2, 1, 1, corrh=2.0, corrv=0.0).boards(2, [(300, 0), (0, 200)])
    # Only segment 2 was played, and won by ten points.
    a.match(2, 1, 2).boards(2, [(50, 40)], 1, 2, segment=2).change(1, 2, 1, 2, 0.0, 0.0).change(1, 2, 1, 2, 0.0, 0.0)
    a.match(3, 1, 1).boards(3, [(50, 40)])
    return a.write(spark, str(scratch / "reports"))


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_edges_between_rooms(spark, path):
    assert rows(audits.ten_point_boards(spark, path)) == [(1, 1, 1, 1, 1, "imp", 420, 430, "visitors"), (2, 1, 2, 2, 1, "bam", 50, 40, "home")]
    assert rows(audits.odd_difference_boards(spark, path)) == [(1, 1, 1, 1, 2, "imp", 100, 95)]


def test_bands(spark, path):
    assert rows(audits.threshold_edges(spark, path)) == [(2, 1, 1, 1, 300, 200, 300, "third", 1.0)]
    # tourn, mode, segments, top, middle, small, all_zero, paired boards, ten-point boards
    assert rows(audits.band_summary(spark, path)) == [(1, "imp", 1, 0, 0, 1, 0, 2, 1), (2, "bam", 2, 0, 2, 0, 0, 3, 1)]


def test_progress(spark, path):
    assert rows(audits.matches_without_segment1(spark, path)) == [(2, 1, 2, 1)]
    assert rows(audits.unfinished_matches(spark, path)) == [(1, 1, 1, 2, 4, 2, 2), (2, 1, 2, 1, 2, 1, 1)]
    assert rows(audits.round_progress(spark, path)) == [(1, 1, 2, 1, 0), (2, 1, 2, 2, 1)]
    assert rows(audits.tournament_summary(spark, path), "tourn", "mode", "n", "matches", "score_rows", "entered", "paired", "segments", "manual_changes") == [
        (1, "imp", 2, 2, 6, 5, 2, 1, 0), (2, "bam", 2, 2, 6, 6, 3, 2, 1)]


def test_sessions_equal_a_scan_in_order(spark, data_dir):
    path, want = str(data_dir / "sf0.001"), []
    valid = valid_tournaments(path)
    entries = sorted((r["tourn"], r["rnd"], r["entered_at"]) for r in read(path, "scores") if r["score"] is not None and r["tourn"] in valid)
    for tourn, rnd, at in entries:
        last = want[-1] if want and want[-1][:2] == [tourn, rnd] else None
        waited = (at - last[4]).total_seconds() / 60 if last else None
        if last and waited <= 30:
            last[4:6] = at, last[5] + 1
        else:
            want.append([tourn, rnd, last[2] + 1 if last else 1, at, at, 1, waited])
    got, want = C.spark_rows(audits.play_sessions(spark, path)), C.rows_of(want)
    assert got == want, C.diff(got, want)


def test_the_host_shows_imp_matches_as_draws(spark, path):
    assert set(rows(scoring.excluded_scores(spark, path), "tourn", "mecz")) == {(1, 0), (2, 1), (3, 1)}
    # A started match gets 1.5 n for both sides; the other keeps what it has.
    found = {r.tabl: (r.vph, r.vpv) for r in scoring.seeded_draws(spark, path).where("tourn = 1").collect()}
    assert found == {1: (3.0, 3.0), 2: (1.0, None)}
    assert scoring.seeded_draws(spark, path).where("tourn != 1").count() == 0


def test_both_modes(spark, path):
    found = {r[:3]: r[3:] for r in rows(rescore.cross_mode_results(spark, path))}
    # BAM: the host's 2 : 2, one board taken back from the visitors, one point each for the drawn balance.
    assert found[1, 1, 1] == (4.0, 2.0, 3.0, 3.0, True)
    # A board each, and one point more for home's balance in either mode.
    assert found[2, 1, 1] == (4.0, 2.0, 4.0, 2.0, False)


def test_changes_a_run_would_make(spark, path):
    assert rows(rescore.correction_diff(spark, path), "tourn", "rnd", "tabl") == [(1, 1, 1), (1, 1, 2), (2, 1, 2)]


def test_results_of_a_past_moment(spark, path):
    then = lambda at: {r[:3]: r[3:] for r in rows(rescore.match_results_as_of(spark, path, at), "tourn", "rnd", "tabl", "home_points", "visitors_points")}
    start = T0.replace(tzinfo=dt.timezone.utc)
    before, after = then(start - dt.timedelta(seconds=1)), then(start)
    assert before == {(1, 1, 1): (0, 0), (1, 1, 2): (1, 0), (2, 1, 1): (0, 0), (2, 1, 2): (0, 0)}
    assert after == before | {(1, 1, 1): (3, 3), (2, 1, 1): (4, 2)}


def test_edits_older_than_the_bound_are_dropped(spark, scratch, out_dir):
    """The second file brings an edit that is a week older than the newest one."""
    old, new = Archive().tournament(1, "BAM", 2).match(1), Archive()
    path = old.change(5, 1, 1, 1, 0.0, 1.0, minutes=20_000).write(spark, str(scratch / "late"))
    new.change(6, 1, 1, 1, 0.0, 4.0, minutes=5_000).change(7, 1, 1, 1, 0.0, 2.0, minutes=19_900)
    ledgers = {}
    for job in (ledger_stream.ledger_stream, ledger_stream.ledger_stream_watermark):
        job(spark, path).count()
    new.tables(spark).changes.coalesce(1).write.mode("append").parquet(f"{path}/changes.parquet")
    for job in (ledger_stream.ledger_stream, ledger_stream.ledger_stream_watermark):
        ledgers[job.__name__] = job(spark, path).first()["h_adj"]
    assert ledgers == {"ledger_stream": 7.0, "ledger_stream_watermark": 3.0}


def test_matches_without_a_row_are_found_by_counting(spark, tmp_path):
    a = Archive().tournament(1, "IMP", 2).match(1, 1, 1).match(1, 1, 1).match(1, 1, 3)
    a.boards(1, [(50, 40)]).boards(1, [(50, None), (60, 60)], 1, 2).boards(9, [(50, 40)])
    found = audits.orphan_scores(spark, a.write(spark, str(tmp_path / "a")))
    assert rows(found) == [(1, 1, 2, 4, 3, True), (9, 1, 1, 2, 2, False)]
    assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()  # which may copy all match keys to every task
