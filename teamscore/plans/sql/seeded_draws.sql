-- seeded_draws: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
complete AS (
    SELECT tourn, rnd, tabl, segment, board FROM scores
    WHERE score IS NOT NULL
    GROUP BY tourn, rnd, tabl, segment, board
    HAVING count(*) = 2
),
m AS (SELECT DISTINCT tourn, rnd, tabl, corrh, corrv, vph, vpv FROM matches),
started AS (SELECT DISTINCT tourn, rnd, tabl FROM complete)
SELECT m.tourn, m.rnd, m.tabl, m.corrh, m.corrv,
       CAST(CASE WHEN st.tourn IS NOT NULL THEN 1.5 * v.n ELSE m.vph END AS DOUBLE) AS vph,
       CAST(CASE WHEN st.tourn IS NOT NULL THEN 1.5 * v.n ELSE m.vpv END AS DOUBLE) AS vpv
FROM m JOIN valid v ON v.tourn = m.tourn AND v.mode = 'imp'
LEFT JOIN started st ON st.tourn = m.tourn AND st.rnd = m.rnd AND st.tabl = m.tabl
