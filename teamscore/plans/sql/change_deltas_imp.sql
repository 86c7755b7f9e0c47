-- change_deltas_imp: DuckDB statement of the job's result over the input tables.
SELECT change_id, tourn, rnd, tabl,
       CASE WHEN old_corrh IS NOT NULL AND new_corrh IS NOT NULL AND old_corrh <> new_corrh
            THEN new_corrh - old_corrh ELSE 0.0 END AS h_delta,
       CASE WHEN old_corrv IS NOT NULL AND new_corrv IS NOT NULL AND old_corrv <> new_corrv
            THEN new_corrv - old_corrv ELSE 0.0 END AS v_delta
FROM (SELECT DISTINCT * FROM changes WHERE by_engine IS NOT TRUE)
