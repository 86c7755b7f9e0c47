-- lost_edits: DuckDB statement of the job's result over the input tables.
WITH ch AS (SELECT DISTINCT * FROM changes),
valid AS (
    SELECT tourn, lower(trim(any_value(mode))) AS mode FROM tournaments GROUP BY tourn
    HAVING count(*) = 1 AND any_value(boardspersegment) >= 1 AND lower(trim(any_value(mode))) IN ('bam', 'imp')
),
pairs AS (
    SELECT tourn, rnd, tabl, lag(change_id) OVER w AS after_change_id, change_id AS before_change_id,
           lag(ts) OVER w AS after_ts, ts AS before_ts,
           lag(new_corrh) OVER w AS old_corrh, old_corrh AS new_corrh,
           lag(new_corrv) OVER w AS old_corrv, old_corrv AS new_corrv
    FROM ch WINDOW w AS (PARTITION BY tourn, rnd, tabl ORDER BY ts, change_id)
)
SELECT p.*,
       CASE mode WHEN 'bam' THEN p.new_corrh - coalesce(p.old_corrh, 0) WHEN 'imp' THEN coalesce(p.new_corrh - p.old_corrh, 0) END AS h_delta,
       CASE mode WHEN 'bam' THEN p.new_corrv - coalesce(p.old_corrv, 0) WHEN 'imp' THEN coalesce(p.new_corrv - p.old_corrv, 0) END AS v_delta
FROM pairs p LEFT JOIN valid USING (tourn)
WHERE after_change_id IS NOT NULL
  AND (p.old_corrh IS DISTINCT FROM p.new_corrh OR p.old_corrv IS DISTINCT FROM p.new_corrv)
