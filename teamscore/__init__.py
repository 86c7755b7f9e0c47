"""Scoring by board and balance points of bridge team matches on Spark.

Two teams, home and visitors, play the same boards in two rooms. Each board is
worth one point (a win, a tie at a difference of ten or less, or a loss), and each
segment of ``n`` boards adds ``n`` points for the comparison of the teams' gross
totals. ``teamscore`` scores whole archives of such tournaments with DataFrames:
it pairs the rooms of every board, bands the segment balances, keeps manual
corrections in a ledger fed by a batch or streaming change feed, and publishes the
corrected match results.

Packages:

* :mod:`teamscore.sources` -- table schemas, readers and publishing writers.
* :mod:`teamscore.functions` -- column expressions for the scoring rules.
* :mod:`teamscore.operators` -- DataFrame-to-DataFrame building blocks.
* :mod:`teamscore.plans` -- the jobs a user runs, each taking ``(spark, path)``.
* :mod:`teamscore.streaming` -- Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
