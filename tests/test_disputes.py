"""Histories, corrections and repairs against the scoring jobs run over changed input. All
tournaments are made up for the tests."""

import datetime as dt
import itertools
import random

import pytest
from builders import T0, Archive

import compare as C
from teamscore.plans import disputes, rescore, standings
from teamscore.sources.schemas import LINEUPS, MATCH_KEY, TEAMS

AT = [None, *(dt.datetime(2016 + y, m, 3, 12, tzinfo=dt.timezone.utc) for y, m in ((2, 5), (6, 9), (9, 2)))]


def test_history_gives_the_results_of_any_moment(spark, data_dir, out_dir):
    path = str(data_dir / "sf0.001")
    history = disputes.result_history(spark, path).persist()
    for at in AT:
        held = history.where("from_ts is null") if at is None else history.where(
            f"(from_ts is null or from_ts <= timestamp'{at.isoformat()}') and (until_ts is null or until_ts > timestamp'{at.isoformat()}')")
        want = C.spark_rows(rescore.match_results_as_of(spark, path, at or dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)))
        got = C.spark_rows(held.select(*rescore.RESULT_COLUMNS))
        assert got == want, C.diff(got, want)
    last = C.spark_rows(history.where("until_ts is null").select(*rescore.RESULT_COLUMNS))
    assert last == C.spark_rows(rescore.archive_refresh(spark, path).select(*rescore.RESULT_COLUMNS))
    rows = sorted(map(tuple, history.select(*MATCH_KEY, "period", "from_ts", "until_ts", "home_points", "visitors_points").collect()))
    for a, b in itertools.pairwise(rows):
        if a[:3] == b[:3]:
            assert b[3] == a[3] + 1 and a[5] == b[4] and a[6:] != b[6:]
        else:
            assert b[3] == 1 and b[4] is None and a[5] is None


def test_history_worked_out_by_hand(spark, tmp_path, out_dir):
    """A draw of 6 : 6 begins with the board's second score, which also wins board and balance for home;
    a penalty of 1 is later taken back."""
    a = Archive().tournament(1, "IMP", 4).match(1)
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    a.score(1, 1, 1, 1, 1, 1, 420, at=minute(1)).score(1, 1, 1, 1, 1, 2, 100, at=minute(2))
    a.change(7, 1, 1, 1, 0.0, -1.0, minutes=3).change(8, 1, 1, 1, -1.0, 0.0, minutes=4)
    rows = disputes.result_history(spark, a.write(spark, str(tmp_path / "a"))).orderBy("period").collect()
    assert [(r.period, r.from_ts, r.home_points, r.visitors_points) for r in rows] == [
        (1, None, 0.0, 0.0), (2, minute(2), 9.0, 3.0), (3, minute(3), 8.0, 3.0), (4, minute(4), 9.0, 3.0)]


def test_places_lost_to_corrections(spark, tmp_path, out_dir):
    """Three BAM matches without scores: points are the corrections alone."""
    a = Archive().tournament(1, "BAM", 2)
    for tabl, (h, v) in enumerate([(20.0, 18.0), (-2.0, 17.0), (0.0, None)], start=1):
        a.match(1, 1, tabl).ledger(1, 1, tabl, h, v)
    path = a.match(1, 2, 1).ledger(1, 2, 1, 19.0, 0.0001).write(spark, str(tmp_path / "a"))
    lineups = [(1, 1, 1, 1, 2), (1, 1, 2, 3, 4), (1, 1, 2, 3, 4), (1, 1, 3, 5, 6), (1, 2, 1, 3, None)]
    spark.createDataFrame(lineups, LINEUPS).write.parquet(f"{path}/lineups.parquet")
    spark.createDataFrame([], TEAMS).write.parquet(f"{path}/teams.parquet")
    got = {(r.rnd, r.team): (r.adjustment, r.total, r["rank"], r.rank_without) for r in disputes.correction_effects(spark, path).collect()}
    # Team 3 ends with 17 after a correction of -2; without it, it would have 19 and pass teams 2 and 4.
    assert got == {(1, 1): (20.0, 20.0, 1, 4), (1, 2): (18.0, 18.0, 2, 4), (1, 3): (-2.0, 17.0, 3, 2),
                   (1, 4): (17.0, 17.0, 3, 4), (2, 3): (19.0, 17.0, 3, 6)}


def test_ranks_agree_with_the_standings(spark, data_dir, out_dir):
    path = str(data_dir / "sf0.001")
    table = standings.standings(spark, path).collect()
    last = {}
    for r in table:
        last[r.tourn] = max(last.get(r.tourn, 0), r.rnd)
    final = {(r.tourn, r.team): r for r in table if r.rnd == last[r.tourn]}
    rows = disputes.correction_effects(spark, path).collect()
    assert rows
    for r in rows:
        assert (r.total, r["rank"]) == (final[r.tourn, r.team].total, final[r.tourn, r.team]["rank"])
        without = round(r.total - r.adjustment, 3)
        assert r.rank_without == 1 + sum(x.total > without for x in final.values() if x.tourn == r.tourn and x.team != r.team)


@pytest.mark.parametrize("mode", ["IMP", "BAM"])
def test_repairs_reach_what_trying_every_way_reaches(spark, tmp_path, out_dir, mode):
    rng = random.Random(mode)
    cases = [([(420, 420), (100, 100), (-50, -50)], [(620, 120)])] if mode == "IMP" else []
    score = lambda: rng.choice([-620, -100, -50, 0, 50, 90, 100, 110, 420, 425])
    cases += [([(score(), score()) for _ in range(rng.randint(0, 3))], [(score(), score()) for _ in range(rng.randint(1, 3))]) for _ in range(8)]
    broken, tried = Archive(), Archive()
    ways = {}
    for tourn, (good, bad) in enumerate(cases, start=1):
        broken.tournament(tourn, mode, 4).match(tourn).ledger(tourn, 1, 1, 1.0, None).boards(tourn, good)
        for board, (x, y) in enumerate(bad, start=10):
            room = rng.choice([1, 2])
            broken.score(tourn, 1, 1, 1, board, room, x).score(tourn, 1, 1, 1, board, room, y, mecz=0)
        broken.score(tourn, 1, 1, 1, 99, 2, 50).score(tourn, 1, 1, 1, 99, 2, 50)  # one entry stored twice
        for way in itertools.product([False, True], repeat=len(bad)):
            key = 1000 * tourn + len(ways)
            ways[key] = tourn
            tried.tournament(key, mode, 4).match(key).ledger(key, 1, 1, 1.0, None).boards(key, good)
            for board, (turn, (x, y)) in enumerate(zip(way, bad), start=10):
                for room, s in zip((1, 2), (y, x) if turn else (x, y)):
                    tried.score(key, 1, 1, 1, board, room, s)
    found = {r.tourn: r for r in disputes.room_repair_outcomes(spark, broken.write(spark, str(tmp_path / "broken"))).collect()}
    ends = {t: [] for t in found}
    for r in rescore.archive_refresh(spark, tried.write(spark, str(tmp_path / "tried"))).collect():
        ends[ways[r.tourn]].append((r.home_points, r.visitors_points))
    assert len(found) == len(cases)
    for tourn, r in found.items():
        home, visitors = zip(*ends[tourn])
        assert (r.home_least, r.home_most, r.visitors_least, r.visitors_most) == (min(home), max(home), min(visitors), max(visitors))
        assert r.faults == len(cases[tourn - 1][1]) and r.settled == (min(home) == max(home))
    if mode == "IMP":  # less the penalty: 3 to 9, now 6
        assert (found[1].home_points, found[1].home_least, found[1].home_most) == (7.0, 4.0, 10.0)
