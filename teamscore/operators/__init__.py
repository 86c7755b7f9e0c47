"""DataFrame-to-DataFrame building blocks of the scoring, ledger and audit jobs.

Each operator takes and returns lazy DataFrames, so a job is one logical plan
that Catalyst optimises as a whole.
"""
