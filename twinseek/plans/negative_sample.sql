WITH params AS (
  SELECT (SELECT max(dt) FROM bid_log) AS d,
         (SELECT cid FROM conversion_log GROUP BY cid ORDER BY count(*) DESC, cid LIMIT 1) AS c
),
conv_split AS (
  SELECT hour, cid AS cid_dir, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM conversion_log
),
conv AS (
  SELECT hour, cid_dir, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cid, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS evid,
         regexp_replace(f[24], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS channel, regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device, 1 AS label
  FROM conv_split WHERE len(f) >= 25
),
idmap_split AS (
  SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log
),
all_pairs AS (
  SELECT DISTINCT day, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid FROM idmap_split WHERE len(f) >= 2
),
pairs AS (SELECT agsid, aguserid FROM all_pairs, params WHERE day = params.d)
SELECT agsid, aguserid FROM pairs
WHERE agsid NOT IN (SELECT agsid FROM conv, params WHERE cid_dir = params.c)
  AND ('0x' || substr(md5('42:' || agsid || ':' || aguserid), 1, 8))::BIGINT < 0.001 * 4294967296
