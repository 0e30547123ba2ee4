WITH idmap_split AS (
  SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log
),
all_pairs AS (
  SELECT DISTINCT day, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid FROM idmap_split WHERE len(f) >= 2
),
lines AS (SELECT day, count(*) AS lines, CAST(sum(CASE WHEN len(f) < 2 THEN 1 ELSE 0 END) AS BIGINT) AS malformed FROM idmap_split GROUP BY day)
SELECT l.day, l.lines, l.malformed,
  (SELECT count(*) FROM all_pairs p WHERE p.day = l.day) AS pairs,
  l.lines - l.malformed - (SELECT count(*) FROM all_pairs p WHERE p.day = l.day) AS repeated,
  (SELECT count(*) FROM all_pairs p WHERE p.day = l.day AND aguserid = '') AS empty_ids,
  (SELECT count(*) FROM (SELECT aguserid FROM all_pairs p WHERE p.day = l.day AND aguserid <> '' GROUP BY aguserid HAVING count(*) >= 2)) AS shared_ids,
  (SELECT count(*) FROM (SELECT agsid FROM all_pairs p WHERE p.day = l.day AND aguserid <> '' GROUP BY agsid HAVING count(*) >= 2)) AS multi_device
FROM lines l
