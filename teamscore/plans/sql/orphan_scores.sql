-- orphan_scores: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
)
SELECT s.tourn, s.rnd, s.tabl, count(*) AS score_rows, count(s.score) AS entered,
       bool_or(v.tourn IS NOT NULL) AS valid
FROM scores s LEFT JOIN valid v ON v.tourn = s.tourn
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.tourn = s.tourn AND m.rnd = s.rnd AND m.tabl = s.tabl)
GROUP BY s.tourn, s.rnd, s.tabl
