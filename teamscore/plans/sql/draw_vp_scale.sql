-- draw_vp_scale: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
)
SELECT t.tourn, t.dimp,
       CAST(CASE WHEN v.tourn IS NOT NULL AND t.dimp = 0 THEN 1.5 * v.n ELSE t.vpns END AS DOUBLE) AS vpns,
       CAST(CASE WHEN v.tourn IS NOT NULL AND t.dimp = 0 THEN 1.5 * v.n ELSE t.vpew END AS DOUBLE) AS vpew
FROM tabvp t LEFT JOIN valid v ON v.tourn = t.tourn AND v.mode = 'imp'
