"""Run one job from the command line.

    python -m teamscore JOB ARCHIVE [--master local[8]] [--out FOLDER] [--show N]

``ARCHIVE`` is the folder holding ``<table>.parquet`` for each input table.
Published outputs go to ``--out`` (sets ``spark.teamscore.outputDir``); the job's
result is counted and its first rows printed.
"""

from __future__ import annotations

import argparse

from teamscore.plans import audits, ledger, rescore, scoring, standings
from teamscore.session import build_session
from teamscore.streaming import ledger_stream, live_rescore, progress_stream

MODULES = (scoring, rescore, ledger, audits, standings, ledger_stream, live_rescore, progress_stream)


def find_job(name: str):
    """The job function called ``name`` in the plans and streaming modules."""
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="teamscore", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("archive")
    p.add_argument("--master", default=None)
    p.add_argument("--out", default=None)
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    job = find_job(a.job)
    conf = {"spark.teamscore.outputDir": a.out} if a.out else {}
    spark = build_session(a.master, conf=conf)
    df = job(spark, a.archive)
    df.show(a.show, truncate=False)
    print(f"{df.count()} rows")


if __name__ == "__main__":
    main()
