-- stale_imp_tournaments: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
)
SELECT s.tourn, count(*) AS counted_rows, max(s.entered_at) AS last_entry
FROM scores s JOIN valid v ON v.tourn = s.tourn AND v.mode = 'imp'
WHERE s.mecz <> 0
GROUP BY s.tourn
