-- complete_boards: DuckDB statement of the job's result over the input tables.
WITH complete AS (
    SELECT tourn, rnd, tabl, segment, board FROM scores
    WHERE score IS NOT NULL
    GROUP BY tourn, rnd, tabl, segment, board
    HAVING count(*) = 2
)
SELECT * FROM complete
