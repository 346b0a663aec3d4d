-- Broken, repeated and duplicated impression keys per table and partition.
WITH t AS (
  SELECT 'serve_log' AS table_name, pt, imp_id, md5(CAST(s AS VARCHAR)) AS h
  FROM (SELECT pt, imp_id, serve_log AS s FROM serve_log)
  UNION ALL
  SELECT 'sample_train', pt, imp_id, md5(CAST(s AS VARCHAR)) FROM (SELECT pt, imp_id, sample_train AS s FROM sample_train)
  UNION ALL
  SELECT 'sample_test', pt, imp_id, md5(CAST(s AS VARCHAR)) FROM (SELECT pt, imp_id, sample_test AS s FROM sample_test)
), keys AS (
  SELECT table_name, pt, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys
  FROM (SELECT table_name, pt, imp_id, count(*) AS n FROM t
        WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b') GROUP BY ALL)
  GROUP BY ALL
)
SELECT a.table_name, a.pt, a.rows, a.bad_key_rows,
       coalesce(k.distinct_keys, 0) AS distinct_keys, coalesce(k.repeated_keys, 0) AS repeated_keys,
       a.rows - a.distinct_rows AS duplicate_rows
FROM (
  SELECT table_name, pt, count(*) AS rows,
         count(*) FILTER (WHERE imp_id IS NULL OR imp_id IN ('', 'b')) AS bad_key_rows,
         count(DISTINCT h) AS distinct_rows
  FROM t GROUP BY ALL
) a LEFT JOIN keys k USING (table_name, pt)
