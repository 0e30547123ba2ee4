WITH params AS (
  SELECT (SELECT max(dt) FROM bid_log) AS d,
         (SELECT cid FROM conversion_log GROUP BY cid ORDER BY count(*) DESC, cid LIMIT 1) AS c
),
idmap_split AS (
  SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log
),
all_pairs AS (
  SELECT DISTINCT day, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid FROM idmap_split WHERE len(f) >= 2
),
pairs AS (SELECT agsid, aguserid FROM all_pairs, params WHERE day = params.d)
SELECT p.agsid, b.aguserid, b.site, b.time, b.ip, b.ua
FROM pairs p JOIN (SELECT * FROM bid_log, params WHERE dt = params.d AND app = false AND aguserid IS NOT NULL AND aguserid <> '') b
  USING (aguserid)
