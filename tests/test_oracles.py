"""Every job with a fixed result against its DuckDB statement, on the smallest
archive and on the archive with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

import compare as C
from teamscore.plans import audits, ledger, rescore, scoring
from teamscore.plans.oracles import oracle_queries
from teamscore.streaming import ledger_stream, live_rescore, progress_stream

MODULES = (scoring, rescore, ledger, audits, ledger_stream, live_rescore, progress_stream)
ORACLES = oracle_queries()


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("archive", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_statement(spark, data_dir, out_dir, archive, name):
    path = str(data_dir / archive)
    got = C.spark_rows(job(name)(spark, path))
    want = C.duck_rows(C.duck(path), ORACLES[name])
    assert got == want, C.diff(got, want)


def test_every_oracle_names_a_job():
    for name in ORACLES:
        assert job(name)
