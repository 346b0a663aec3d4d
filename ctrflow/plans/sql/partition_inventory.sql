-- Data files inside dated partition folders, from raw directory-listing lines.
WITH e AS (
  SELECT string_split(regexp_replace(trim(line), ' +', ' ', 'g'), ' ') AS f FROM fs_listing
), files AS (
  SELECT f[8] AS path, try_cast(f[5] AS BIGINT) AS bytes,
         try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M') AS modified,
         regexp_extract(f[8], '^(.*)/([^/]+)/([^/]+)$', 1) AS dataset,
         regexp_extract(f[8], '^(.*)/([^/]+)/([^/]+)$', 2) AS folder,
         regexp_extract(f[8], '^(.*)/([^/]+)/([^/]+)$', 3) AS name
  FROM e WHERE len(f) = 8 AND f[1] LIKE '-%'
)
SELECT DISTINCT dataset, split_part(folder, '=', 1) AS part_key,
       try_strptime(split_part(folder, '=', 2), '%Y-%m-%d')::DATE AS day, path, bytes, modified
FROM files
WHERE split_part(folder, '=', 1) IN ('stat_date', 'pt')
  AND regexp_matches(split_part(folder, '=', 2), '^\d{4}-\d{2}-\d{2}$')
  AND try_strptime(split_part(folder, '=', 2), '%Y-%m-%d') IS NOT NULL
  AND name <> '_SUCCESS' AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
