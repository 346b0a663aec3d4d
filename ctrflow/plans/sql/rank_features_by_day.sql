-- Gain-ratio ranking of the training features in every partition (1 = smallest, NULL last).
WITH rows AS (
  SELECT * EXCLUDE (imp_id, ticket_tag_3, sample_date)
  FROM sample_train WHERE imp_id IS NOT NULL AND imp_id <> 'b'
), cont AS (
  SELECT pt, column_name, coalesce(value, 'null') AS value, coalesce(ctr_label, 'null') AS label, count(*) AS n
  FROM rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ctr_label, pt))))
  GROUP BY ALL
), hy AS (
  SELECT pt, -sum(n / t * log2(n / t)) AS hy
  FROM (SELECT pt, coalesce(ctr_label, 'null') AS y, count(*) AS n, sum(count(*)) OVER (PARTITION BY pt) AS t
        FROM rows GROUP BY pt, 2)
  GROUP BY pt
), per_value AS (
  SELECT pt, column_name, value, sum(n) AS nx, sum(n * log2(n)) AS sxy FROM cont GROUP BY ALL
), per_col AS (
  SELECT pt, column_name, sum(nx) AS N, count(*) AS k, sum(nx * log2(nx)) AS sx, sum(sxy) AS sxy
  FROM per_value GROUP BY ALL
), g AS (
  SELECT p.pt, column_name,
         CASE WHEN k > 1 THEN greatest(0, least(hy - (sx - sxy) / N, hy, log2(N) - sx / N)) / (log2(N) - sx / N) END
           AS gain_ratio
  FROM per_col p JOIN hy USING (pt)
)
SELECT pt, column_name, gain_ratio,
       row_number() OVER (PARTITION BY pt ORDER BY gain_ratio ASC NULLS LAST, column_name)::INTEGER AS rank
FROM g
