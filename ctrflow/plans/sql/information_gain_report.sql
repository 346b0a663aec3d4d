-- Entropy breakdown of every training feature of the newest day; NULL reads as 'null'.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * EXCLUDE (imp_id, ticket_tag_3, sample_date, pt)
  FROM sample_train WHERE pt = (SELECT day FROM d) AND imp_id IS NOT NULL AND imp_id <> 'b'
), cont AS (
  SELECT column_name, coalesce(value, 'null') AS value, coalesce(ctr_label, 'null') AS label, count(*) AS n
  FROM rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ctr_label))))
  GROUP BY ALL
), hy AS (
  SELECT -sum(n / t * log2(n / t)) AS label_entropy
  FROM (SELECT coalesce(ctr_label, 'null') AS y, count(*) AS n, sum(count(*)) OVER () AS t FROM rows GROUP BY 1)
), per_value AS (
  SELECT column_name, value, sum(n) AS nx, sum(n * log2(n)) AS sxy FROM cont GROUP BY ALL
), per_col AS (
  SELECT column_name, sum(nx) AS N, count(*) AS distinct_values, sum(nx * log2(nx)) AS sx, sum(sxy) AS sxy
  FROM per_value GROUP BY ALL
), e AS (
  SELECT column_name, distinct_values,
         CASE WHEN distinct_values > 1 THEN log2(N) - sx / N ELSE 0.0 END AS hx,
         (sx - sxy) / N AS hyx, (SELECT label_entropy FROM hy) AS hy
  FROM per_col
)
SELECT column_name, distinct_values, greatest(hx, 0) AS entropy, greatest(hyx, 0) AS conditional_entropy,
       greatest(0, least(hy - hyx, hy, hx)) AS information_gain,
       CASE WHEN distinct_values > 1 THEN greatest(0, least(hy - hyx, hy, hx)) / hx END AS gain_ratio,
       hy AS label_entropy
FROM e
