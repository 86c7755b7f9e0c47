-- ledger_as_of: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
ch AS (SELECT DISTINCT * FROM changes WHERE ts <= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
kept AS (
    SELECT c.*, v.mode AS rule FROM ch c JOIN valid v ON v.tourn = c.tourn
    WHERE c.by_engine IS NOT TRUE
),
deltas AS (
    SELECT tourn, rnd, tabl,
        CASE WHEN rule = 'bam' THEN new_corrh - coalesce(old_corrh, 0)
             WHEN old_corrh IS NOT NULL AND new_corrh IS NOT NULL AND old_corrh <> new_corrh
                 THEN new_corrh - old_corrh ELSE 0.0 END AS h,
        CASE WHEN rule = 'bam' THEN new_corrv - coalesce(old_corrv, 0)
             WHEN old_corrv IS NOT NULL AND new_corrv IS NOT NULL AND old_corrv <> new_corrv
                 THEN new_corrv - old_corrv ELSE 0.0 END AS v
    FROM kept
),
dsum AS (
    SELECT tourn, rnd, tabl,
           CASE WHEN count(*) FILTER (WHERE h IS NULL) > 0 THEN NULL ELSE sum(h) END AS h,
           CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE sum(v) END AS v
    FROM deltas GROUP BY tourn, rnd, tabl
),
prior AS (SELECT DISTINCT tourn, rnd, tabl, h_adj, v_adj FROM ledger),
newledger AS (
    SELECT coalesce(p.tourn, d.tourn) AS tourn, coalesce(p.rnd, d.rnd) AS rnd,
           coalesce(p.tabl, d.tabl) AS tabl,
           CAST(CASE WHEN d.tourn IS NULL THEN p.h_adj WHEN p.tourn IS NULL THEN d.h
                ELSE p.h_adj + d.h END AS DOUBLE) AS h_adj,
           CAST(CASE WHEN d.tourn IS NULL THEN p.v_adj WHEN p.tourn IS NULL THEN d.v
                ELSE p.v_adj + d.v END AS DOUBLE) AS v_adj
    FROM prior p FULL OUTER JOIN dsum d
        ON d.tourn = p.tourn AND d.rnd = p.rnd AND d.tabl = p.tabl
)
SELECT * FROM newledger
