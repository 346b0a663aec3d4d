-- Share of main-model SDK requests without a MAC address on the newest access-log day.
WITH d AS (SELECT max(pt) AS day FROM access_log),
rows AS (SELECT mac FROM access_log WHERE pt = (SELECT day FROM d) AND model_type = 13001)
SELECT (SELECT day FROM d) AS pt, 'mac' AS column_name, count(*) AS total,
       count(*) FILTER (WHERE mac IS NOT NULL AND mac <> '') AS present,
       CASE WHEN count(*) > 0
            THEN 100.0 * (1 - count(*) FILTER (WHERE mac IS NOT NULL AND mac <> '') / count(*)) END AS missing_rate,
       CASE WHEN count(*) > 0
            THEN printf('%.5f%%', 100.0 * (1 - count(*) FILTER (WHERE mac IS NOT NULL AND mac <> '') / count(*)))
       END AS missing_text
FROM rows
