-- change_chain_gaps: DuckDB statement of the job's result over the input tables.
WITH ch AS (SELECT DISTINCT * FROM changes),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY tourn, rnd, tabl ORDER BY ts, change_id) AS k FROM ch
)
SELECT c.change_id, c.tourn, c.rnd, c.tabl, p.change_id AS prev_change_id,
       c.old_corrh IS DISTINCT FROM p.new_corrh AS h_gap,
       c.old_corrv IS DISTINCT FROM p.new_corrv AS v_gap
FROM ordered c JOIN ordered p ON p.tourn = c.tourn AND p.rnd = c.rnd AND p.tabl = c.tabl AND p.k = c.k - 1
WHERE c.old_corrh IS DISTINCT FROM p.new_corrh OR c.old_corrv IS DISTINCT FROM p.new_corrv
