-- change_deltas_bam: DuckDB statement of the job's result over the input tables.
SELECT change_id, tourn, rnd, tabl,
       new_corrh - coalesce(old_corrh, 0) AS h_delta, new_corrv - coalesce(old_corrv, 0) AS v_delta
FROM (SELECT DISTINCT * FROM changes WHERE by_engine IS NOT TRUE)
