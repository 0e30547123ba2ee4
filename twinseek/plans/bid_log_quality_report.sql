WITH b AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour FROM bid_log)
SELECT dt, source, count(*) AS rows,
  CAST(sum(CASE WHEN app THEN 1 ELSE 0 END) AS BIGINT) AS app_rows,
  CAST(sum(CASE WHEN app IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS app_null,
  CAST(sum(CASE WHEN aguserid IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_ids,
  CAST(sum(CASE WHEN aguserid = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_ids,
  CAST(sum(CASE WHEN hour IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_time,
  CAST(sum(CASE WHEN hour IS NOT NULL AND substr(time, 1, 10) < dt THEN 1 ELSE 0 END) AS BIGINT) AS late,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bid_log x WHERE x.dt = b.dt AND x.source = b.source)) AS repeats
FROM b GROUP BY dt, source
