"""Standings and scorecards on small archives made up for the tests."""

import pytest
from builders import Archive

from teamscore.plans.rescore import archive_refresh
from teamscore.plans.standings import match_scorecards, rank_teams, standings
from teamscore.sources.publish import read_published
from teamscore.sources.schemas import LINEUPS, TEAMS


@pytest.fixture()
def archive(spark, tmp_path):
    a = Archive().tournament(1, "IMP", 2).tournament(2, " bam ", 2).tournament(3, None, 2)
    for tourn in (1, 2, 3):
        for tabl in (1, 2):
            a.match(tourn, 1, tabl).boards(tourn, [(100 * tabl, 0), (50, 40)], 1, tabl)
        a.match(tourn, 2, 1, vph=3.0, vpv=None)
    a.match(1, 1, 1).ledger(1, 1, 1, -1.0, 0.0).change(5, 1, 1, 1, 0.0, 0.0, 1.0, 3.5)
    path = a.write(spark, str(tmp_path / "archive"))
    lineups = [(1, 1, 1, 11, 12), (1, 1, 1, 11, 12), (1, 1, 2, 13, None), (1, 2, 1, 12, 15), (2, 1, 1, 21, 22), (3, 1, 1, 31, 32)]
    teams = [(11, 1, " Ąż "), (11, 1, " Ąż "), (12, 1, "Same"), (13, 1, "Same"), (21, 2, None)]
    spark.createDataFrame(lineups, LINEUPS).write.parquet(f"{path}/lineups.parquet")
    spark.createDataFrame(teams, TEAMS).write.parquet(f"{path}/teams.parquet")
    return path


def test_points_reach_teams_or_are_listed(spark, archive, out_dir):
    rows = standings(spark, archive).collect()
    final = archive_refresh(spark, archive).collect()
    unplaced = read_published(spark, str(out_dir), "unplaced_results").collect()
    assert {(r.tourn, r.rnd, r.team) for r in rows} == {(1, r, t) for r in (1, 2) for t in (11, 12, 13, 15)} | {(2, 1, 21), (2, 1, 22)}
    assert {(r.tourn, r.rnd, r.tabl, r.side) for r in unplaced} == {
        (1, 1, 2, "visitors"), *[(2, r, t, s) for r, t in ((1, 2), (2, 1)) for s in ("home", "visitors")]}
    assert sum(r.points for r in rows) + sum(r.points for r in unplaced) == sum(r.home_points + r.visitors_points for r in final)
    by = {(r.rnd, r.team): r for r in rows if r.tourn == 1}
    assert by[1, 11].name == " Ąż " and by[1, 15].name is None and by[1, 15].points == 0
    assert by[2, 12].total == by[1, 12].points + by[2, 12].points
    for r in rows:
        others = [x.total for x in rows if (x.tourn, x.rnd) == (r.tourn, r.rnd)]
        assert r.rank == 1 + sum(x > r.total for x in others)


def test_ties_share_a_rank(spark):
    lineups = spark.createDataFrame([(1, 1, 1, 1, 2), (1, 1, 2, 3, 4)], LINEUPS)
    sides = spark.createDataFrame([(1, 1, t, p) for t, p in ((1, 5.0), (2, 7.0004), (3, 7.0), (4, 1.0))], "tourn long, rnd int, team long, points double")
    rows = rank_teams(sides, lineups, spark.createDataFrame([], TEAMS)).collect()
    assert {r.team: r["rank"] for r in rows} == {2: 1, 3: 1, 1: 3, 4: 4}


def test_scorecard_parts_add_up(spark, archive):
    cards = {(r.tourn, r.rnd, r.tabl): r for r in match_scorecards(spark, archive).collect()}
    final = {(r.tourn, r.rnd, r.tabl): r for r in archive_refresh(spark, archive).collect()}
    assert cards.keys() == final.keys()
    for key, r in cards.items():
        for side in ("home", "visitors"):
            parts = sum(r[f"{side}_{p}"] for p in ("base", "boards", "balance", "manual"))
            assert parts == r[f"{side}_points"] == final[key][f"{side}_points"]
    one = cards[1, 1, 1]
    # A draw of 1.5 n, one board won and one tied, a lead above a third, a penalty and a bonus.
    assert (one.home_base, one.home_boards, one.home_manual, one.visitors_manual) == (3.0, 1.0, -1.0, 2.5)
    assert [tuple(b) for b in one.boards] == [(1, 100, 0, 1.0, -1.0), (2, 50, 40, 0.0, 0.0)]
    assert (one.home_name, one.visitors_name) == (" Ąż ", "Same") and cards[1, 2, 1].boards == []
