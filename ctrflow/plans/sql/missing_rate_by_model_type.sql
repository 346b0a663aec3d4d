-- Missing rate of every access-log identifier per day and model type.
WITH long AS (
  SELECT pt, model_type, column_name, value
  FROM access_log
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (app_key, mac, imei, oaid, idfa, ip, user_agent, sdk_version))
)
SELECT pt, model_type, column_name,
       count(*) AS total,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS present,
       100.0 * (1 - count(*) FILTER (WHERE value IS NOT NULL AND value <> '') / count(*)) AS missing_rate
FROM long
GROUP BY pt, model_type, column_name
