"""The jobs a user runs. Each takes ``(spark, path)``, reads the archive's
tables under ``path`` and returns the result as a lazy DataFrame; jobs that
publish also write their outputs (see :mod:`teamscore.sources.publish`)."""
