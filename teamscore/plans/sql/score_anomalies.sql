-- score_anomalies: DuckDB statement of the job's result over the input tables.
WITH b AS (
    SELECT tourn, rnd, tabl, segment, board, count(*) AS rows, count(score) AS entered,
           count(*) FILTER (WHERE score IS NOT NULL AND room = 1) AS o,
           count(*) FILTER (WHERE score IS NOT NULL AND room = 2) AS c,
           count(*) FILTER (WHERE room NOT IN (1, 2)) AS bad,
           count(*) FILTER (WHERE score % 10 <> 0) AS odd,
           count(*) FILTER (WHERE abs(score) > 2500) AS extreme
    FROM scores GROUP BY tourn, rnd, tabl, segment, board
),
rep AS (
    SELECT DISTINCT tourn, rnd, tabl, segment, board FROM scores
    GROUP BY tourn, rnd, tabl, segment, board, room, score, mecz, entered_at HAVING count(*) > 1
)
SELECT tourn, rnd, tabl, segment, board, 'extra_rows' AS kind, rows FROM b WHERE entered > 2
UNION ALL
SELECT tourn, rnd, tabl, segment, board, 'same_room', rows FROM b WHERE entered = 2 AND NOT (o = 1 AND c = 1)
UNION ALL
SELECT tourn, rnd, tabl, segment, board, 'bad_room', rows FROM b WHERE bad > 0
UNION ALL
SELECT b.tourn, b.rnd, b.tabl, b.segment, b.board, 'repeated_row', b.rows FROM b
JOIN rep r ON r.tourn = b.tourn AND r.rnd = b.rnd AND r.tabl = b.tabl AND r.segment = b.segment AND r.board = b.board
UNION ALL
SELECT tourn, rnd, tabl, segment, board, 'odd_score', rows FROM b WHERE odd > 0
UNION ALL
SELECT tourn, rnd, tabl, segment, board, 'extreme_score', rows FROM b WHERE extreme > 0
