-- Calibration report of every serving day: 20 score buckets with cumulative precision,
-- recall and F1, and a 'total' row with exact AUC and clipped log loss.
WITH o AS (
  SELECT imp_id, pt AS sample_date, pre_ctr FROM serve_log WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), t AS (
  SELECT imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS sample_date, ctr_label
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), ok AS (
  SELECT o.sample_date, try_cast(o.pre_ctr AS DOUBLE) AS p, try_cast(t.ctr_label AS DOUBLE) AS y
  FROM o JOIN t ON o.imp_id = t.imp_id AND o.sample_date = t.sample_date
  WHERE try_cast(o.pre_ctr AS DOUBLE) IS NOT NULL AND try_cast(t.ctr_label AS DOUBLE) IS NOT NULL
), b AS (
  SELECT *, (19 - floor(p / 0.05))::INTEGER AS bucket FROM ok
), grid AS (
  SELECT DISTINCT sample_date, unnest(range(0, 20)) AS bucket FROM ok
), stats AS (
  SELECT g.sample_date, g.bucket,
         count(b.y) FILTER (WHERE b.y = 0) AS neg_cnt, count(b.y) FILTER (WHERE b.y = 1) AS pos_cnt,
         avg(b.p) AS pre_ctr_avg
  FROM grid g LEFT JOIN b USING (sample_date, bucket) GROUP BY ALL
), cum AS (
  SELECT *, sum(pos_cnt) OVER w AS cp, sum(pos_cnt + neg_cnt) OVER w AS cr,
         sum(pos_cnt) OVER (PARTITION BY sample_date) AS P
  FROM stats WINDOW w AS (PARTITION BY sample_date ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), by_score AS (
  SELECT sample_date, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM ok GROUP BY ALL
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY sample_date ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
), auc AS (
  SELECT sample_date,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM ranked GROUP BY ALL
), loss AS (
  SELECT sample_date,
         avg(-y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) - (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))
           AS log_loss
  FROM ok GROUP BY ALL
)
SELECT '[' || CAST(round((19 - bucket) * 0.05::DOUBLE, 2) AS VARCHAR) || ', ' || CAST(round((20 - bucket) * 0.05::DOUBLE, 2) AS VARCHAR) || ')'
         AS pre_ctr_section,
       bucket, neg_cnt, pos_cnt, pre_ctr_avg,
       CASE WHEN neg_cnt + pos_cnt > 0 THEN pos_cnt / (neg_cnt + pos_cnt) END AS stat_ctr,
       CASE WHEN cr > 0 THEN cp / cr END AS precision,
       CASE WHEN P > 0 THEN cp / P END AS recall,
       CASE WHEN cr + P > 0 THEN 2 * cp / (cr + P) END AS f1,
       NULL::DOUBLE AS auc, NULL::DOUBLE AS log_loss, sample_date
FROM cum
UNION ALL
SELECT 'total', NULL, s.neg, s.pos, NULL, NULL, NULL, NULL, NULL, a.auc, l.log_loss, s.sample_date
FROM (SELECT sample_date, sum(neg_cnt) AS neg, sum(pos_cnt) AS pos FROM stats GROUP BY ALL) s
JOIN auc a USING (sample_date) JOIN loss l USING (sample_date)
