-- Daily AUC of served scores by the 200-threshold trapezoid rule (thresholds i/199, ends
-- widened by 1e-7, a score above a threshold counting as positive).
WITH o AS (
  SELECT imp_id, pt AS sample_date, pre_ctr FROM serve_log WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), t AS (
  SELECT imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS sample_date, ctr_label
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), ok AS (
  SELECT o.sample_date, try_cast(o.pre_ctr AS DOUBLE) AS p, try_cast(t.ctr_label AS DOUBLE) AS y
  FROM o JOIN t ON o.imp_id = t.imp_id AND o.sample_date = t.sample_date
  WHERE try_cast(o.pre_ctr AS DOUBLE) IS NOT NULL AND try_cast(t.ctr_label AS DOUBLE) IS NOT NULL
), th AS (
  SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1 + 1e-7 ELSE i / 199.0 END AS thr
  FROM range(0, 200) r(i)
), days AS (
  SELECT sample_date, count(*) AS pairs, count(*) FILTER (WHERE y = 1) AS P, count(*) FILTER (WHERE y = 0) AS N
  FROM ok GROUP BY ALL
), rates AS (
  SELECT d.sample_date, th.i,
         (SELECT count(*) FROM ok WHERE ok.sample_date = d.sample_date AND y = 1 AND p > th.thr) / d.P AS tpr,
         (SELECT count(*) FROM ok WHERE ok.sample_date = d.sample_date AND y = 0 AND p > th.thr) / d.N AS fpr
  FROM days d, th WHERE d.P > 0 AND d.N > 0
), steps AS (
  SELECT sample_date, (fpr - lead(fpr) OVER w) * (tpr + lead(tpr) OVER w) / 2 AS a
  FROM rates WINDOW w AS (PARTITION BY sample_date ORDER BY i)
), area AS (
  SELECT sample_date, abs(sum(a)) AS auc FROM steps GROUP BY sample_date
)
SELECT d.sample_date, d.pairs, a.auc FROM days d LEFT JOIN area a USING (sample_date)
