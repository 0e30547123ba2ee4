SELECT source, dt, aguserid, app, site, time, ip, browser, ua, ingest_ts, hour,
       coalesce(hour IS NOT NULL AND substr(time, 1, 10) < dt, false) AS late
FROM (SELECT *, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour FROM bid_log)
