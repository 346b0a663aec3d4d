-- Gain ratio of the served feature values against the labels of the same impressions, all days;
-- rank 1 is the smallest ratio, NULL ratios last, ties by column name.
WITH o AS (
  SELECT * EXCLUDE (uid, log_time, spm, settle_type, pre_ctr, best_ticketid), pt AS _day FROM serve_log
  WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), t AS (
  SELECT imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS _day, ctr_label
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), pairs AS (
  SELECT o.* EXCLUDE (imp_id, pt, _day), t.ctr_label FROM o JOIN t ON o.imp_id = t.imp_id AND o._day = t._day
), cont AS (
  SELECT column_name, coalesce(value, 'null') AS value, coalesce(ctr_label, 'null') AS label, count(*) AS n
  FROM pairs UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ctr_label))))
  GROUP BY ALL
), hy AS (
  SELECT -sum(n / t * log2(n / t)) AS hy
  FROM (SELECT coalesce(ctr_label, 'null') AS y, count(*) AS n, sum(count(*)) OVER () AS t FROM pairs GROUP BY 1)
), per_value AS (
  SELECT column_name, value, sum(n) AS nx, sum(n * log2(n)) AS sxy FROM cont GROUP BY ALL
), per_col AS (
  SELECT column_name, sum(nx) AS N, count(*) AS k, sum(nx * log2(nx)) AS sx, sum(sxy) AS sxy FROM per_value GROUP BY ALL
), g AS (
  SELECT column_name,
         CASE WHEN k > 1 THEN greatest(0, least((SELECT hy FROM hy) - (sx - sxy) / N, (SELECT hy FROM hy),
                                                log2(N) - sx / N)) / (log2(N) - sx / N) END AS gain_ratio
  FROM per_col
)
SELECT column_name, gain_ratio,
       row_number() OVER (ORDER BY gain_ratio ASC NULLS LAST, column_name)::INTEGER AS rank
FROM g
