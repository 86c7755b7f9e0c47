-- ledger_history: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
ch AS (SELECT DISTINCT * FROM changes),
kept AS (SELECT c.*, v.mode FROM ch c JOIN valid v ON v.tourn = c.tourn WHERE c.by_engine IS NOT TRUE),
deltas AS (
    SELECT change_id, tourn, rnd, tabl, ts,
        CASE WHEN mode = 'bam' THEN new_corrh - coalesce(old_corrh, 0)
             WHEN old_corrh IS NOT NULL AND new_corrh IS NOT NULL AND old_corrh <> new_corrh
                 THEN new_corrh - old_corrh ELSE 0.0 END AS h_delta,
        CASE WHEN mode = 'bam' THEN new_corrv - coalesce(old_corrv, 0)
             WHEN old_corrv IS NOT NULL AND new_corrv IS NOT NULL AND old_corrv <> new_corrv
                 THEN new_corrv - old_corrv ELSE 0.0 END AS v_delta
    FROM kept
),
prior AS (SELECT DISTINCT tourn, rnd, tabl, h_adj, v_adj FROM ledger),
upto AS (
    SELECT d.change_id, d.tourn, d.rnd, d.tabl, d.ts, d.h_delta, d.v_delta,
           sum(e.h_delta) AS hs, count(*) FILTER (WHERE e.h_delta IS NULL) AS hn,
           sum(e.v_delta) AS vs, count(*) FILTER (WHERE e.v_delta IS NULL) AS vn
    FROM deltas d JOIN deltas e ON e.tourn = d.tourn AND e.rnd = d.rnd AND e.tabl = d.tabl
        AND (e.ts < d.ts OR (e.ts = d.ts AND e.change_id <= d.change_id))
    GROUP BY d.change_id, d.tourn, d.rnd, d.tabl, d.ts, d.h_delta, d.v_delta
)
SELECT u.change_id, u.tourn, u.rnd, u.tabl, u.ts, u.h_delta, u.v_delta,
       CASE WHEN u.hn > 0 OR (p.tourn IS NOT NULL AND p.h_adj IS NULL) THEN NULL
            ELSE coalesce(p.h_adj, 0) + u.hs END AS h_adj_after,
       CASE WHEN u.vn > 0 OR (p.tourn IS NOT NULL AND p.v_adj IS NULL) THEN NULL
            ELSE coalesce(p.v_adj, 0) + u.vs END AS v_adj_after
FROM upto u LEFT JOIN prior p ON p.tourn = u.tourn AND p.rnd = u.rnd AND p.tabl = u.tabl
