-- segment_size_mismatch: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
seg AS (
    SELECT tourn, rnd, tabl, segment, count(DISTINCT board) AS boards FROM scores
    GROUP BY tourn, rnd, tabl, segment
)
SELECT s.tourn, s.rnd, s.tabl, s.segment, s.boards, v.n
FROM seg s JOIN valid v ON v.tourn = s.tourn WHERE s.boards <> v.n
