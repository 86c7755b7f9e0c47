-- excluded_scores: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
)
SELECT s.tourn, s.rnd, s.tabl, s.segment, s.board, s.room, s.score,
       CASE WHEN v.tourn IS NOT NULL THEN 0 ELSE s.mecz END AS mecz, s.entered_at
FROM scores s LEFT JOIN valid v ON v.tourn = s.tourn AND v.mode = 'imp'
