-- Exact ROC AUC (ties count one half) and clipped log loss of served scores per serving day.
WITH o AS (
  SELECT imp_id, pt AS sample_date, pre_ctr FROM serve_log
  WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), t AS (
  SELECT imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS sample_date, ctr_label
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), pairs AS (
  SELECT o.sample_date, try_cast(o.pre_ctr AS DOUBLE) AS p, try_cast(t.ctr_label AS DOUBLE) AS y
  FROM o JOIN t ON o.imp_id = t.imp_id AND o.sample_date = t.sample_date
), ok AS (
  SELECT * FROM pairs WHERE p IS NOT NULL AND y IS NOT NULL AND NOT isnan(p) AND NOT isinf(p)
), by_score AS (
  SELECT sample_date, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM ok GROUP BY sample_date, p
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY sample_date ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
)
SELECT a.sample_date, a.pairs, a.positives,
       CASE WHEN b.P > 0 AND b.N > 0 THEN b.num / (b.P * b.N) END AS auc,
       a.log_loss
FROM (
  SELECT sample_date, count(*) AS pairs, count(*) FILTER (WHERE y = 1) AS positives,
         avg(-y * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             - (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss
  FROM ok GROUP BY sample_date
) a JOIN (
  SELECT sample_date, sum(pos * (below + neg / 2.0)) AS num, sum(pos)::DOUBLE AS P, sum(neg)::DOUBLE AS N
  FROM ranked GROUP BY sample_date
) b USING (sample_date)
