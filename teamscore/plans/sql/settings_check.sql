-- settings_check: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
seen AS (
    SELECT tourn FROM tournaments UNION SELECT tourn FROM scores UNION SELECT tourn FROM matches
    UNION SELECT tourn FROM tabvp UNION SELECT tourn FROM changes UNION SELECT tourn FROM ledger
),
checked AS (
    SELECT seen.tourn,
           CASE WHEN s.tourn IS NULL THEN 'missing'
                WHEN s.k >= 2 THEN 'repeated'
                WHEN s.n IS NULL OR s.n < 1 THEN 'no_size'
                WHEN s.mode IS NULL OR s.mode NOT IN ('bam', 'imp') THEN 'no_mode'
           END AS reason
    FROM seen LEFT JOIN settings s ON s.tourn = seen.tourn
)
SELECT tourn, reason FROM checked WHERE reason IS NOT NULL
