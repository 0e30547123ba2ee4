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
pairs AS (SELECT agsid, aguserid FROM all_pairs, params WHERE day = params.d),
sbids AS (
  SELECT aguserid, site, hour FROM (
    SELECT aguserid, site, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour
    FROM bid_log, params WHERE dt = params.d AND app = false AND aguserid IS NOT NULL AND aguserid <> '')
  WHERE hour IS NOT NULL
),
cand_counts AS (
  SELECT p.agsid, count(DISTINCT b.hour) AS hourcount,
         count(DISTINCT b.site) + max(CASE WHEN b.site IS NULL THEN 1 ELSE 0 END) AS sitecount,
         count(*) AS bidcount
  FROM pairs p JOIN sbids b USING (aguserid) GROUP BY p.agsid
),
candidates AS (
  SELECT agsid, CAST(hourcount AS BIGINT) AS hourcount, CAST(sitecount AS BIGINT) AS sitecount,
  CAST(CASE WHEN sitecount BETWEEN 1 AND 5 THEN sitecount WHEN sitecount BETWEEN 6 AND 13 THEN 6 ELSE 0 END AS DOUBLE) AS sitenum,
  CAST(bidcount AS BIGINT) AS bidcount,
  
  CAST(CASE WHEN bidcount BETWEEN 1 AND 3 THEN bidcount WHEN bidcount BETWEEN 4 AND 8 THEN 4 ELSE 0 END AS DOUBLE) AS bidnum,
  CAST(CASE WHEN bidcount / hourcount <= 2 THEN 0 WHEN bidcount / hourcount <= 5 THEN 1
            WHEN bidcount / hourcount <= 9 THEN 2 WHEN bidcount / hourcount <= 12 THEN 3
            WHEN bidcount / hourcount <= 50 THEN 4 ELSE 5 END AS INTEGER) AS bidhourrate,
  CAST(CASE WHEN sitecount / hourcount < 0.9 THEN 0 WHEN sitecount / hourcount <= 1.2 THEN 1
            WHEN sitecount / hourcount <= 2.0 THEN 2 ELSE 3 END AS INTEGER) AS sitehourrate
  FROM cand_counts
)
SELECT * FROM candidates
