-- unlogged_corrections: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
m AS (SELECT DISTINCT tourn, rnd, tabl, corrh, corrv FROM matches)
SELECT m.tourn, m.rnd, m.tabl, m.corrh, m.corrv
FROM m JOIN valid v ON v.tourn = m.tourn
WHERE ((m.corrh IS NOT NULL AND m.corrh <> 0) OR (m.corrv IS NOT NULL AND m.corrv <> 0))
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.tourn = m.tourn AND l.rnd = m.rnd AND l.tabl = m.tabl)
  AND NOT EXISTS (SELECT 1 FROM changes c WHERE c.tourn = m.tourn AND c.rnd = m.rnd AND c.tabl = m.tabl)
