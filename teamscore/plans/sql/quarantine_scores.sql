-- quarantine_scores: DuckDB statement of the job's result over the input tables.
WITH b AS (
    SELECT tourn, rnd, tabl, segment, board,
           count(score) AS entered,
           count(*) FILTER (WHERE score IS NOT NULL AND room = 1) AS o,
           count(*) FILTER (WHERE score IS NOT NULL AND room = 2) AS c,
           count(*) FILTER (WHERE room NOT IN (1, 2)) AS bad
    FROM scores GROUP BY tourn, rnd, tabl, segment, board
),
unscorable AS (
    SELECT tourn, rnd, tabl, segment, board FROM b
    WHERE entered > 2 OR (entered = 2 AND NOT (o = 1 AND c = 1)) OR bad > 0
)
SELECT s.* FROM scores s
JOIN unscorable u ON u.tourn = s.tourn AND u.rnd = s.rnd AND u.tabl = s.tabl
    AND u.segment = s.segment AND u.board = s.board
