-- Rows, labels and click rate of each sample partition.
WITH s AS (
  SELECT 'train' AS split, * FROM sample_train
  UNION ALL
  SELECT 'test' AS split, * FROM sample_test
)
SELECT split, pt,
       count(*) AS rows,
       count(*) FILTER (WHERE ctr_label IN ('0', '1')) AS labelled,
       count(*) FILTER (WHERE ctr_label = '1') AS positives,
       count(*) - count(*) FILTER (WHERE ctr_label IN ('0', '1')) AS other_labels,
       count(DISTINCT imp_id) FILTER (WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')) AS distinct_keys,
       CASE WHEN count(*) FILTER (WHERE ctr_label IN ('0', '1')) > 0
            THEN count(*) FILTER (WHERE ctr_label = '1') * 1.0
                 / count(*) FILTER (WHERE ctr_label IN ('0', '1')) END AS ctr
FROM s
GROUP BY split, pt
