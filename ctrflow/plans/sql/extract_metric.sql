-- Every 'auc = <value>,' occurrence in the training logs; NULL when the value is not a finite number.
WITH m AS (
  SELECT log_path, line_no, unnest(regexp_extract_all(line, 'auc = ([^,]*),', 1)) AS v FROM train_log
)
SELECT log_path, line_no,
       CASE WHEN isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END AS auc
FROM m
