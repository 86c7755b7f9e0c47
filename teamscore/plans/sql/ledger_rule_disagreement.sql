-- ledger_rule_disagreement: DuckDB statement of the job's result over the input tables.
WITH settings AS (
    SELECT tourn, count(*) AS k, any_value(lower(trim(mode))) AS mode,
           any_value(boardspersegment) AS n
    FROM tournaments GROUP BY tourn
),
valid AS (
    SELECT tourn, mode, n FROM settings
    WHERE k = 1 AND n >= 1 AND mode IN ('bam', 'imp')
),
ch_b AS (SELECT DISTINCT * FROM changes WHERE TRUE),
kept_b AS (
    SELECT c.*, 'bam' AS rule FROM ch_b c JOIN valid v ON v.tourn = c.tourn
    WHERE c.by_engine IS NOT TRUE
),
deltas_b AS (
    SELECT tourn, rnd, tabl,
        CASE WHEN rule = 'bam' THEN new_corrh - coalesce(old_corrh, 0)
             WHEN old_corrh IS NOT NULL AND new_corrh IS NOT NULL AND old_corrh <> new_corrh
                 THEN new_corrh - old_corrh ELSE 0.0 END AS h,
        CASE WHEN rule = 'bam' THEN new_corrv - coalesce(old_corrv, 0)
             WHEN old_corrv IS NOT NULL AND new_corrv IS NOT NULL AND old_corrv <> new_corrv
                 THEN new_corrv - old_corrv ELSE 0.0 END AS v
    FROM kept_b
),
dsum_b AS (
    SELECT tourn, rnd, tabl,
           CASE WHEN count(*) FILTER (WHERE h IS NULL) > 0 THEN NULL ELSE sum(h) END AS h,
           CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE sum(v) END AS v
    FROM deltas_b GROUP BY tourn, rnd, tabl
),
prior_b AS (SELECT DISTINCT tourn, rnd, tabl, h_adj, v_adj FROM ledger),
bamledger AS (
    SELECT coalesce(p.tourn, d.tourn) AS tourn, coalesce(p.rnd, d.rnd) AS rnd,
           coalesce(p.tabl, d.tabl) AS tabl,
           CAST(CASE WHEN d.tourn IS NULL THEN p.h_adj WHEN p.tourn IS NULL THEN d.h
                ELSE p.h_adj + d.h END AS DOUBLE) AS h_adj,
           CAST(CASE WHEN d.tourn IS NULL THEN p.v_adj WHEN p.tourn IS NULL THEN d.v
                ELSE p.v_adj + d.v END AS DOUBLE) AS v_adj
    FROM prior_b p FULL OUTER JOIN dsum_b d
        ON d.tourn = p.tourn AND d.rnd = p.rnd AND d.tabl = p.tabl
),
ch_i AS (SELECT DISTINCT * FROM changes WHERE TRUE),
kept_i AS (
    SELECT c.*, 'imp' AS rule FROM ch_i c JOIN valid v ON v.tourn = c.tourn
    WHERE c.by_engine IS NOT TRUE
),
deltas_i AS (
    SELECT tourn, rnd, tabl,
        CASE WHEN rule = 'bam' THEN new_corrh - coalesce(old_corrh, 0)
             WHEN old_corrh IS NOT NULL AND new_corrh IS NOT NULL AND old_corrh <> new_corrh
                 THEN new_corrh - old_corrh ELSE 0.0 END AS h,
        CASE WHEN rule = 'bam' THEN new_corrv - coalesce(old_corrv, 0)
             WHEN old_corrv IS NOT NULL AND new_corrv IS NOT NULL AND old_corrv <> new_corrv
                 THEN new_corrv - old_corrv ELSE 0.0 END AS v
    FROM kept_i
),
dsum_i AS (
    SELECT tourn, rnd, tabl,
           CASE WHEN count(*) FILTER (WHERE h IS NULL) > 0 THEN NULL ELSE sum(h) END AS h,
           CASE WHEN count(*) FILTER (WHERE v IS NULL) > 0 THEN NULL ELSE sum(v) END AS v
    FROM deltas_i GROUP BY tourn, rnd, tabl
),
prior_i AS (SELECT DISTINCT tourn, rnd, tabl, h_adj, v_adj FROM ledger),
impledger AS (
    SELECT coalesce(p.tourn, d.tourn) AS tourn, coalesce(p.rnd, d.rnd) AS rnd,
           coalesce(p.tabl, d.tabl) AS tabl,
           CAST(CASE WHEN d.tourn IS NULL THEN p.h_adj WHEN p.tourn IS NULL THEN d.h
                ELSE p.h_adj + d.h END AS DOUBLE) AS h_adj,
           CAST(CASE WHEN d.tourn IS NULL THEN p.v_adj WHEN p.tourn IS NULL THEN d.v
                ELSE p.v_adj + d.v END AS DOUBLE) AS v_adj
    FROM prior_i p FULL OUTER JOIN dsum_i d
        ON d.tourn = p.tourn AND d.rnd = p.rnd AND d.tabl = p.tabl
)
SELECT b.tourn, b.rnd, b.tabl, b.h_adj AS h_bam_rule, b.v_adj AS v_bam_rule,
       i.h_adj AS h_imp_rule, i.v_adj AS v_imp_rule
FROM bamledger b JOIN impledger i ON i.tourn = b.tourn AND i.rnd = b.rnd AND i.tabl = b.tabl
WHERE EXISTS (SELECT 1 FROM kept_b k WHERE k.tourn = b.tourn AND k.rnd = b.rnd AND k.tabl = b.tabl)
  AND (b.h_adj IS DISTINCT FROM i.h_adj OR b.v_adj IS DISTINCT FROM i.v_adj)
