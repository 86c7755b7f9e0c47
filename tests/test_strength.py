"""Team strengths on tournaments made up for the tests."""

import random

import numpy as np
import pytest
from builders import Archive

from teamscore.plans import strength as S
from teamscore.sources.schemas import LINEUPS

MATCHES = "tourn long, home_team long, visitors_team long, lead double"


def test_three_teams_worked_out_by_hand(spark, tmp_path, out_dir):
    """Of three teams, 1 beats 2 by 8 : 4, then 2 and 3 draw 6 : 6."""
    a = Archive().tournament(1, "IMP", 4).match(1, 1, 1).match(1, 2, 1).match(1, 3, 1)
    a.boards(1, [(420, 420), (100, 100), (-50, -50), (620, 600)], 1, 1).boards(1, [(100, 100), (50, 50)], 2, 1)
    a.change(1, 1, 1, 1, 0.0, 0.0)
    path = a.write(spark, str(tmp_path / "archive"))
    spark.createDataFrame([(1, 1, 1, 1, 2), (1, 1, 1, 1, 2), (1, 2, 1, 2, 3), (1, 3, 1, 3, 1)], LINEUPS).write.parquet(f"{path}/lineups.parquet")
    rows = {r.team: r for r in S.team_strength(spark, path).collect()}
    # The match of round 1 ends 7 : 5 (one board won, balances level); that of round 3 has no boards.
    assert [round(rows[t].strength, 3) for t in (1, 2, 3)] == [6.667, 5.667, 5.667]
    assert [(rows[t].pool, rows[t].matches) for t in (1, 2, 3)] == [(1, 1), (1, 2), (1, 1)]


@pytest.mark.parametrize("direct", [1000, 0])
def test_least_squares_in_every_pool(spark, out_dir, direct):
    rng = random.Random(4)
    games = [(t, *rng.sample(range(10 * t, 10 * t + 9), 2), rng.choice([-3.5, 0.0, 1.0, 6.0])) for t in (1, 2) for _ in range(25)]
    games += [(2, 90 + i, 91 + i, float(i)) for i in range(6)] + [(3, 1, 2, 2.0), (3, 5, 4, 0.0)]
    found = {(r.tourn, r.team): r for r in S.fit_strengths(spark.createDataFrame(games, MATCHES), direct).collect()}
    assert found.keys() == {(t, x) for t, a, b, _ in games for x in (a, b)}
    for tourn, pool in {(r.tourn, r.pool) for r in found.values()}:
        teams = sorted(x for (t, x), r in found.items() if (t, r.pool) == (tourn, pool))
        assert pool == teams[0]
        rows = [g for g in games if g[0] == tourn and g[1] in teams]
        played = np.array([[(x == a) - (x == b) for x in teams] for _, a, b, _ in rows], float)
        want = np.linalg.lstsq(played, np.array([g[3] for g in rows]), rcond=None)[0]
        assert np.allclose([found[tourn, x].fit for x in teams], want - want.mean(), atol=1e-4)
    assert len({r.pool for (t, _), r in found.items() if t == 3}) == 2


def test_a_league_of_many_teams_is_solved_in_one_task(spark, out_dir, monkeypatch):
    """Every match ends as the teams' strengths say, so these are the exact answer."""
    monkeypatch.setattr(S, "fit_large", lambda pairs: pytest.fail("spread over the cluster"))
    rng = random.Random(6)
    true = {team: rng.uniform(-5, 5) for team in range(1, 1501)}
    pairs = [(a, a % 1000 + 1) for a in range(1, 1001)] + [tuple(rng.sample(range(1, 1001), 2)) for _ in range(2000)]
    pairs += [(a, a + 1) for a in range(1001, 1500)]
    games = [(1, a, b, true[a] - true[b]) for a, b in pairs]
    rows = {r.team: r for r in S.fit_strengths(spark.createDataFrame(games, MATCHES)).collect()}
    assert rows.keys() == true.keys() and {r.pool for r in rows.values()} == {1, 1001}
    for pool in (range(1, 1001), range(1001, 1501)):
        mean = np.mean([true[t] for t in pool])
        assert np.allclose([rows[t].fit for t in pool], [true[t] - mean for t in pool], atol=1e-4)
