"""Structured Streaming jobs: the ledger kept current from the change feed, and
corrections and round progress republished while score rows arrive.

Every stream keeps its progress and state in a checkpoint folder inside its
sink folder, tagged with its input location, so it resumes after a stop
without loss or double counting, and progress never outlives the rows it
accounts for. Sinks
replace rows by key; nothing is ever added to a published total.
"""
