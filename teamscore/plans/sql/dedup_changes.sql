-- dedup_changes: DuckDB statement of the job's result over the input tables.
SELECT change_id, any_value(ts) AS ts, any_value(tourn) AS tourn, any_value(rnd) AS rnd,
       any_value(tabl) AS tabl, any_value(old_corrh) AS old_corrh, any_value(new_corrh) AS new_corrh,
       any_value(old_corrv) AS old_corrv, any_value(new_corrv) AS new_corrv,
       any_value(by_engine) AS by_engine, any_value(author) AS author, any_value(note) AS note,
       count(*) AS copies
FROM changes GROUP BY change_id
