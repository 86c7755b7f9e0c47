"""Laws of the scoring, checked on generated matches. Every tournament and score
here is generated for the test."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import compare as C
from builders import Archive
from teamscore.operators import boards as B
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.plans.rescore import rescored_matches, only_tournament
from teamscore.sources.schemas import MATCH_KEY, SEGMENT_KEY

TENS = st.integers(min_value=-76, max_value=76).map(lambda x: x * 10)
SCORE = st.one_of(TENS, st.integers(min_value=-7600, max_value=7600))
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture,
                                       HealthCheck.too_slow])


def matches(score=SCORE, min_boards=1, max_boards=8):
    return st.lists(st.lists(st.tuples(score, score), min_size=min_boards, max_size=max_boards),
                    min_size=1, max_size=6)


def archive(ms, mode="IMP", n=4, swap=False, tourn=1):
    a = Archive().tournament(tourn, mode, n)
    for tabl, boards in enumerate(ms, start=1):
        a.match(tourn, 1, tabl)
        a.boards(tourn, [(c, o) if swap else (o, c) for o, c in boards], tabl=tabl)
    return a


@SLOW
@given(matches())
def test_balances_follow_the_differences_and_swap(spark, ms):
    def bal(swap):
        t = archive(ms, swap=swap).tables(spark)
        return {(r["tabl"]): r for r in
                S.segment_balances(S.segment_scores(B.entered_boards(t.scores))).collect()}

    plain, swapped = bal(False), bal(True)
    for tabl, boards in enumerate(ms, start=1):
        r = plain[tabl]
        assert r["h_saldo"] - r["v_saldo"] == sum(o - c for o, c in boards)
        assert r["max_saldo"] == max(r["h_saldo"], r["v_saldo"])
        assert (swapped[tabl]["h_saldo"], swapped[tabl]["v_saldo"]) == (r["v_saldo"], r["h_saldo"])


@SLOW
@given(matches(), st.integers(min_value=1, max_value=8))
def test_segment_totals_per_mode(spark, ms, n):
    a = archive(ms, "IMP", n, tourn=1)
    b = archive(ms, "BAM", n, tourn=2)
    a.rows = {k: a.rows[k] + b.rows[k] for k in a.rows}
    t = a.tables(spark)
    valid = ST.valid_settings(t.tournaments)
    adj = S.segment_adjustments(S.segment_scores(B.entered_boards(t.scores)), valid)
    for r in adj.collect():
        assert r["h_total"] + r["v_total"] == (0 if r["tourn"] == 1 else n)


@SLOW
@given(st.integers(min_value=1, max_value=8).flatmap(
    lambda n: st.tuples(st.just(n), matches(TENS, n, n))))
def test_modes_agree_on_full_segments(spark, case):
    n, ms = case
    a = archive(ms, "IMP", n, tourn=1)
    b = archive(ms, "BAM", n, tourn=2)
    a.rows = {k: a.rows[k] + b.rows[k] for k in a.rows}
    t = a.tables(spark)
    res = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).collect()
    by = {(r["tourn"], r["tabl"]): (r["home_points"], r["visitors_points"]) for r in res}
    for tabl in range(1, len(ms) + 1):
        assert by[(1, tabl)] == by[(2, tabl)]
        assert sum(by[(1, tabl)]) == 3 * n


@SLOW
@given(st.integers(min_value=2, max_value=8).flatmap(
    lambda n: st.tuples(st.just(n), matches(TENS, 1, n - 1))))
def test_imp_gives_unplayed_boards_to_both(spark, case):
    n, ms = case
    a = archive(ms, "IMP", n, tourn=1)
    b = archive(ms, "BAM", n, tourn=2)
    a.rows = {k: a.rows[k] + b.rows[k] for k in a.rows}
    t = a.tables(spark)
    res = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).collect()
    by = {(r["tourn"], r["tabl"]): (r["home_points"], r["visitors_points"]) for r in res}
    for tabl, boards in enumerate(ms, start=1):
        k = len(boards)
        imp, bam = by[(1, tabl)], by[(2, tabl)]
        assert (imp[0] - bam[0], imp[1] - bam[1]) == (n - k, n - k)


@SLOW
@given(matches(), st.sampled_from(["IMP", "BAM"]))
def test_rescoring_its_own_output_changes_nothing(spark, ms, mode):
    t = archive(ms, mode).tables(spark)
    valid = ST.valid_settings(t.tournaments)
    first = rescored_matches(t, t.ledger, valid)
    published = first.select(*MATCH_KEY, F.col("new_corrh").alias("corrh"),
                             F.col("new_corrv").alias("corrv"), F.col("new_vph").alias("vph"),
                             F.col("new_vpv").alias("vpv"))
    again = rescored_matches(t.with_(matches=published), t.ledger, valid)
    cols = [*MATCH_KEY, "new_corrh", "new_corrv", "new_vph", "new_vpv"]
    assert C.spark_rows(first.select(cols)) == C.spark_rows(again.select(cols))


def test_tournaments_do_not_affect_each_other(spark, data_dir):
    from teamscore.sources.tables import read_tables

    t = read_tables(spark, str(data_dir / "sf0.001"))
    valid = ST.valid_settings(t.tournaments)
    whole = rescored_matches(t, t.ledger, valid)
    cols = [*MATCH_KEY, "new_corrh", "new_corrv", "new_vph", "new_vpv", "home_points"]
    for tourn in [r["tourn"] for r in valid.limit(3).collect()]:
        one = only_tournament(t, tourn)
        alone = rescored_matches(one, one.ledger, ST.valid_settings(one.tournaments))
        assert C.spark_rows(alone.select(cols)) == C.spark_rows(
            whole.where(F.col("tourn") == tourn).select(cols))


def test_segment_key_is_unique(spark, data_dir):
    from teamscore.sources.tables import read_tables

    t = read_tables(spark, str(data_dir / "odd"))
    segs = S.segment_balances(S.segment_scores(B.entered_boards(t.scores)))
    assert segs.count() == segs.select(*SEGMENT_KEY).distinct().count()
