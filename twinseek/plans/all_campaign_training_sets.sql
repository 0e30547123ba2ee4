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
pairsd AS (SELECT a.* FROM all_pairs a, params WHERE a.day = params.d),
tball AS (
  SELECT day, aguserid, site, hour FROM (
    SELECT dt AS day, aguserid, site, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour
    FROM bid_log WHERE app = false AND aguserid IS NOT NULL
      AND site IS NOT NULL AND time IS NOT NULL AND ip IS NOT NULL AND browser IS NOT NULL)
  WHERE hour IS NOT NULL
),
campaigns AS (SELECT DISTINCT cid_dir AS cid FROM conv),
seedsx AS (SELECT cid_dir AS cid, agsid, count(*) AS m FROM conv GROUP BY cid_dir, agsid),
keptx AS (
  SELECT s.cid, p.day, p.agsid, p.aguserid, s.m FROM pairsd p JOIN seedsx s USING (agsid)
  UNION ALL
  SELECT c.cid, p.day, p.agsid, p.aguserid, NULL AS m FROM pairsd p CROSS JOIN campaigns c
  WHERE ('0x' || substr(md5('42:' || p.agsid || ':' || p.aguserid), 1, 8))::BIGINT < 0.001 * 4294967296
    AND NOT EXISTS (SELECT 1 FROM seedsx s WHERE s.cid = c.cid AND s.agsid = p.agsid)
),
mcounts AS (
  SELECT k.day, k.cid, k.agsid, CASE WHEN max(k.m) IS NULL THEN 0 ELSE 1 END AS label,
         count(DISTINCT b.hour) AS hourcount,
         count(DISTINCT b.site) + max(CASE WHEN b.site IS NULL THEN 1 ELSE 0 END) AS sitecount,
         count(*) * max(coalesce(k.m, 1)) AS bidcount
  FROM keptx k JOIN tball b ON b.day = k.day AND b.aguserid = k.aguserid GROUP BY k.day, k.cid, k.agsid
),
mtraining AS (
  SELECT day, cid, agsid, CAST(hourcount AS BIGINT) AS hourcount, CAST(CASE WHEN sitecount BETWEEN 1 AND 5 THEN sitecount WHEN sitecount BETWEEN 6 AND 13 THEN 6 ELSE 0 END AS DOUBLE) AS sitenum,
  CAST(CASE WHEN bidcount BETWEEN 1 AND 3 THEN bidcount WHEN bidcount BETWEEN 4 AND 8 THEN 4 ELSE 0 END AS DOUBLE) AS bidnum,
  CAST(CASE WHEN bidcount / hourcount <= 2 THEN 0 WHEN bidcount / hourcount <= 5 THEN 1
            WHEN bidcount / hourcount <= 9 THEN 2 WHEN bidcount / hourcount <= 12 THEN 3
            WHEN bidcount / hourcount <= 50 THEN 4 ELSE 5 END AS INTEGER) AS bidhourrate,
  CAST(CASE WHEN sitecount / hourcount < 0.9 THEN 0 WHEN sitecount / hourcount <= 1.2 THEN 1
            WHEN sitecount / hourcount <= 2.0 THEN 2 ELSE 3 END AS INTEGER) AS sitehourrate, CAST(label AS INTEGER) AS label
  FROM mcounts
)
SELECT cid, agsid, hourcount, sitenum, bidnum, bidhourrate, sitehourrate, label FROM mtraining
