-- manual_changes: DuckDB statement of the job's result over the input tables.
SELECT DISTINCT * FROM changes WHERE by_engine IS NOT TRUE
