-- missing_draw_rows: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
)
SELECT v.tourn, v.n, count(t.tourn) AS vp_rows
FROM valid v LEFT JOIN tabvp t ON t.tourn = v.tourn
WHERE v.mode = 'imp'
GROUP BY v.tourn, v.n
HAVING count(*) FILTER (WHERE t.dimp = 0) = 0
