"""Hand-worked scoring cases, in both modes, for every band edge and the odd
structural cases. Each case is segment 1 of one match with an empty ledger
unless it says otherwise; all tournaments and scores are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import Archive
from teamscore.operators import boards as B
from teamscore.operators import ledger as L
from teamscore.operators import matches as M
from teamscore.operators import segments as S
from teamscore.operators import settings as ST
from teamscore.plans.rescore import rescored_matches

# case: (n, boards, balances, p, imp adjustment, bam adjustment, final imp, final bam)
CASES = {
    "H1": (4, [(420, 430), (620, -100), (-50, -50), (110, 140)], (1300, 620), 2,
           (2, -2), (5, -1), (8, 4), (8, 4)),
    "H2": (4, [(300, 200), (0, 0), (0, 0), (0, 0)], (300, 200), 1, (2, -2), (3, 1), (8, 4), (8, 4)),
    "H3": (4, [(310, 200), (0, 0), (0, 0), (0, 0)], (310, 200), 2, (3, -3), (4, 0), (9, 3), (9, 3)),
    "H4": (4, [(100, 90), (0, 0), (0, 0), (0, 0)], (100, 90), 1, (1, -1), (2, 2), (7, 5), (7, 5)),
    "H5": (4, [(110, 100), (0, 0), (0, 0), (0, 0)], (110, 100), 0, (0, 0), (1, 3), (6, 6), (6, 6)),
    "H6": (4, [(0, 0)] * 4, (0, 0), 0, (0, 0), (2, 2), (6, 6), (6, 6)),
    "H7": (4, [(400, 450), (0, 0), (0, 0), (0, 0)], (400, 450), -1, (-2, 2), (1, 3),
           (4, 8), (4, 8)),
    "H8": (3, [(-100, 420), (140, 170), (-620, -620)], (760, 1310), -1.5, (-3.5, 3.5), (0, 3),
           (1, 8), (1, 8)),
    "H9": (4, [(420, 170), (100, None), (-50, "absent"), (None, None)], (420, 170), 2, (3, -3),
           (4, 0), (9, 3), (6, 0)),
    "H10": (1, [(400, 450)], (400, 450), -1, (-2, 2), (-0.5, 1.5), (-0.5, 3.5), (-0.5, 3.5)),
}


def _archive():
    a = Archive()
    for i, (name, (n, boards, *_)) in enumerate(CASES.items(), start=1):
        for mode, base in (("IMP", 0), ("BAM", 100)):
            tourn = base + i
            a.tournament(tourn, mode, n).match(tourn).boards(tourn, boards)
    return a


@pytest.fixture(scope="module")
def golden(spark):
    t = _archive().tables(spark)
    valid = ST.valid_settings(t.tournaments)
    segs = S.segment_scores(B.entered_boards(t.scores))
    adj = {r["tourn"]: r for r in S.segment_adjustments(segs, valid).collect()}
    bal = {r["tourn"]: r for r in S.balance_points(segs, valid).collect()}
    res = {r["tourn"]: r for r in rescored_matches(t, t.ledger, valid).collect()}
    return adj, bal, res


@pytest.mark.parametrize("case", list(CASES))
def test_golden_case(golden, case):
    adj, bal, res = golden
    i = list(CASES).index(case) + 1
    n, _, balances, p, imp_adj, bam_adj, imp_final, bam_final = CASES[case]
    for tourn, mode in ((i, "imp"), (100 + i, "bam")):
        b = bal[tourn]
        assert (b["h_saldo"], b["v_saldo"]) == balances
        offset = n / 2 if mode == "bam" else 0
        assert b["h_points"] == p + offset
        assert b["h_points"] + b["v_points"] == (n if mode == "bam" else 0)
        expected_adj = imp_adj if mode == "imp" else bam_adj
        assert (adj[tourn]["h_total"], adj[tourn]["v_total"]) == expected_adj
        r = res[tourn]
        assert (r["new_corrh"], r["new_corrv"]) == expected_adj
        final = imp_final if mode == "imp" else bam_final
        assert (r["home_points"], r["visitors_points"]) == final


def test_no_negative_zero(golden):
    adj, bal, _ = golden
    for rows in (adj, bal):
        for r in rows.values():
            for v in r:
                if isinstance(v, float) and v == 0:
                    assert str(v) == "0.0"


def test_two_scores_in_one_room(spark):
    a = Archive().tournament(1, "IMP", 4).match(1)
    a.score(1, 1, 1, 1, 1, 1, 420).score(1, 1, 1, 1, 1, 1, 430)
    t = a.tables(spark)
    assert B.complete_boards(t.scores).count() == 1
    assert B.paired_boards(t.scores).count() == 0
    r = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).first()
    assert (r["new_vph"], r["new_vpv"]) == (6.0, 6.0)
    assert (r["new_corrh"], r["new_corrv"]) == (0.0, 0.0)


def test_segment_two_never_reaches_the_match(spark):
    boards = CASES["H1"][1]
    a = Archive().tournament(1, "IMP", 4).match(1).boards(1, boards, segment=2)
    t = a.tables(spark)
    valid = ST.valid_settings(t.tournaments)
    segs = S.segment_scores(B.entered_boards(t.scores))
    assert S.segment_adjustments(segs, valid).count() == 1
    r = rescored_matches(t, t.ledger, valid).first()
    assert (r["new_corrh"], r["new_corrv"]) == (0.0, 0.0)
    assert (r["new_vph"], r["new_vpv"]) == (6.0, 6.0)


def test_ledger_only_match(spark):
    a = Archive().tournament(1, "IMP", 4).match(1, vph=3.0, vpv=9.0).ledger(1, 1, 1, -1.0, 0.0)
    t = a.tables(spark)
    r = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).first()
    assert (r["new_corrh"], r["new_corrv"]) == (-1.0, 0.0)
    assert (r["new_vph"], r["new_vpv"]) == (3.0, 9.0)


@pytest.mark.parametrize("mode,expected", [("IMP", (1.5, -2.0)), ("BAM", (4.5, -1.0))])
def test_ledger_is_added(spark, mode, expected):
    a = (Archive().tournament(1, mode, 4).match(1, corrh=7.0, corrv=7.0)
         .boards(1, CASES["H1"][1]).ledger(1, 1, 1, -0.5, 0.0))
    t = a.tables(spark)
    r = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).first()
    assert (r["new_corrh"], r["new_corrv"]) == expected


def test_stored_corrections_are_replaced(spark):
    a = Archive().tournament(1, "IMP", 4).match(1, corrh=7.0, corrv=7.0).boards(1, CASES["H1"][1])
    t = a.tables(spark)
    r = rescored_matches(t, t.ledger, ST.valid_settings(t.tournaments)).first()
    assert (r["new_corrh"], r["new_corrv"]) == (2.0, -2.0)


def test_small_odd_difference(spark):
    a = (Archive().tournament(1, "IMP", 1).tournament(2, "BAM", 1)
         .match(1).match(2).boards(1, [(105, 100)]).boards(2, [(105, 100)]))
    t = a.tables(spark)
    valid = ST.valid_settings(t.tournaments)
    paired = B.paired_boards(t.scores)
    for mode in ("imp", "bam"):
        rows = B.board_results(paired, valid.where(F.col("mode") == mode), mode).collect()
        assert [r["h_bam"] for r in rows] == [0.0]
    ms = M.match_scores(S.segment_scores(B.entered_boards(t.scores)))
    host = {r["tourn"]: r for r in M.host_bam_points(ms, valid).collect()}
    assert (host[2]["base_home"], host[2]["base_visitors"]) == (2.0, 0.0)


def test_unusable_settings_are_rejected(spark):
    a = (Archive().tournament(1, "IMP", 4).tournament(2, "BAM", 4).tournament(2, "BAM", 4)
         .tournament(3, "imp", None).tournament(4, "Swiss", 4).tournament(5, " bam ", 3)
         .match(9).match(1))
    reasons = {r["tourn"]: r["reason"] for r in ST.settings_check(a.tables(spark)).collect()}
    assert reasons == {2: "repeated", 3: "no_size", 4: "no_mode", 9: "missing"}


def test_draw_vp_scale(spark):
    a = Archive().tournament(1, "IMP", 3).vp(1, 0, 6.0, 6.0).vp(1, 1, 7.0, 5.0)
    t = a.tables(spark)
    rows = {r["dimp"]: (r["vpns"], r["vpew"]) for r in
            M.draw_vp_scale(t.tabvp, ST.mode_settings(t.tournaments, "imp")).collect()}
    assert rows == {0: (4.5, 4.5), 1: (7.0, 5.0)}


def _ledger_archive(mode, with_null_edit):
    a = Archive().tournament(1, mode, 4).match(1)
    a.change(1, 1, 1, 1, None, -1.0, by_engine=None)
    a.change(2, 1, 1, 1, -1.0, 4.0, by_engine=True, author="engine/rescore")
    a.change(3, 1, 1, 1, 4.0, 3.5)
    a.change(4, 1, 1, 1, 3.5, 3.5)
    if with_null_edit:
        a.change(5, 1, 1, 1, 3.5, None)
    return a


@pytest.mark.parametrize("mode,null_edit,expected", [
    ("BAM", False, -1.5), ("IMP", False, -0.5), ("BAM", True, None), ("IMP", True, -0.5)])
def test_ledger_rules(spark, mode, null_edit, expected):
    t = _ledger_archive(mode, null_edit).tables(spark)
    valid = ST.valid_settings(t.tournaments)
    # replayed delivery of change 3, made up for the test
    changes = t.changes.unionByName(t.changes.where("change_id = 3"))
    rows = L.ledger_update(changes, t.ledger, valid).collect()
    assert [(r["h_adj"], r["v_adj"]) for r in rows] == [(expected, 0.0)]
    history = L.ledger_history(changes, t.ledger, valid).orderBy("change_id").collect()
    assert history[-1]["h_adj_after"] == expected
    assert [r["change_id"] for r in history] == [1, 3, 4] + ([5] if null_edit else [])


def test_deltas_per_rule(spark):
    t = _ledger_archive("BAM", True).tables(spark)
    manual = L.manual_changes(t.changes)
    bam = {r["change_id"]: r["h_delta"] for r in L.change_deltas(manual, "bam").collect()}
    imp = {r["change_id"]: r["h_delta"] for r in L.change_deltas(manual, "imp").collect()}
    assert bam == {1: -1.0, 3: -0.5, 4: 0.0, 5: None}
    assert imp == {1: 0.0, 3: -0.5, 4: 0.0, 5: 0.0}


def test_prior_ledger_rows_pass_through(spark):
    a = (Archive().tournament(1, "IMP", 4).ledger(1, 2, 3, 1.5, None)
         .ledger(77, 1, 1, 2.0, 2.0).change(1, 1, 1, 1, 0.0, 1.0))
    t = a.tables(spark)
    rows = {(r["tourn"], r["rnd"], r["tabl"]): (r["h_adj"], r["v_adj"]) for r in
            L.ledger_update(t.changes, t.ledger, ST.valid_settings(t.tournaments)).collect()}
    assert rows == {(1, 2, 3): (1.5, None), (77, 1, 1): (2.0, 2.0), (1, 1, 1): (1.0, 0.0)}
