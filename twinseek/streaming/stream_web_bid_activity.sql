WITH b AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour FROM bid_log WHERE app = false AND aguserid IS NOT NULL AND aguserid <> '')
SELECT dt, aguserid, count(*) AS bids, count(DISTINCT hour) AS hours,
       count(DISTINCT site) + max(CASE WHEN site IS NULL THEN 1 ELSE 0 END) AS sites, max(ingest_ts) AS last_ingest
FROM b WHERE hour IS NOT NULL GROUP BY dt, aguserid
