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
),
ptstack AS (SELECT day, cid, label, agsid, 'bidnum' AS feature, 0 AS fpos, CAST(bidnum AS VARCHAR) AS category FROM mtraining UNION ALL SELECT day, cid, label, agsid, 'hourcount' AS feature, 1 AS fpos, CAST(hourcount AS VARCHAR) AS category FROM mtraining UNION ALL SELECT day, cid, label, agsid, 'sitenum' AS feature, 2 AS fpos, CAST(sitenum AS VARCHAR) AS category FROM mtraining UNION ALL SELECT day, cid, label, agsid, 'bidhourrate' AS feature, 3 AS fpos, CAST(bidhourrate AS VARCHAR) AS category FROM mtraining UNION ALL SELECT day, cid, label, agsid, 'sitehourrate' AS feature, 4 AS fpos, CAST(sitehourrate AS VARCHAR) AS category FROM mtraining),
ptotals AS (SELECT day, cid, count(*) AS n, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n_0,
                   sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS n_1 FROM mtraining GROUP BY day, cid),
pchecks AS (
  SELECT day, cid FROM mtraining GROUP BY day, cid
  HAVING count(DISTINCT label) >= 2 AND count(DISTINCT bidnum) >= 2 AND count(DISTINCT hourcount) >= 2
     AND count(DISTINCT sitenum) >= 2 AND count(DISTINCT bidhourrate) >= 2 AND count(DISTINCT sitehourrate) >= 2
),
pcats AS (
  SELECT day, cid, feature, fpos, category, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS s_0,
         sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS s_1, count(*) AS rows
  FROM ptstack GROUP BY day, cid, feature, fpos, category
),
pindexed AS (
  SELECT *, row_number() OVER (PARTITION BY day, cid, feature ORDER BY rows DESC, category) - 1 AS idx,
         count(*) OVER (PARTITION BY day, cid, feature) AS ncat FROM pcats
),
poffsets AS (
  SELECT day, cid, feature, coalesce(sum(ncat - 1) OVER (PARTITION BY day, cid ORDER BY fpos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT DISTINCT day, cid, feature, fpos, ncat FROM pindexed)
),
pmodel AS (
  SELECT i.*, CASE WHEN i.idx < i.ncat - 1 THEN o.off + i.idx END AS slot,
         (i.s_0 + 1) / (t.n_0 + 2) AS theta_0, (i.s_1 + 1) / (t.n_1 + 2) AS theta_1,
         (t.n_0 + 1) / (t.n + 2) AS prior_0, (t.n_1 + 1) / (t.n + 2) AS prior_1
  FROM pindexed i JOIN poffsets o ON i.day = o.day AND i.cid = o.cid AND i.feature = o.feature JOIN ptotals t ON i.day = t.day AND i.cid = t.cid
),
pbase AS (
  SELECT day, cid, max(ln(prior_0)) + sum(CASE WHEN slot IS NOT NULL THEN ln(1 - theta_0) ELSE 0 END) AS b0,
         max(ln(prior_1)) + sum(CASE WHEN slot IS NOT NULL THEN ln(1 - theta_1) ELSE 0 END) AS b1
  FROM pmodel GROUP BY day, cid
),
sball AS (
  SELECT dt AS day, aguserid, site, hour FROM (
    SELECT dt, aguserid, site, CASE WHEN regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$') AND CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23 THEN CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS hour FROM bid_log WHERE app = false AND aguserid IS NOT NULL AND aguserid <> '')
  WHERE hour IS NOT NULL
),
ccall AS (
  SELECT p.day, p.agsid, count(DISTINCT b.hour) AS hourcount,
         count(DISTINCT b.site) + max(CASE WHEN b.site IS NULL THEN 1 ELSE 0 END) AS sitecount, count(*) AS bidcount
  FROM all_pairs p JOIN sball b ON b.day = p.day AND b.aguserid = p.aguserid GROUP BY p.day, p.agsid
),
candall AS (SELECT day, agsid, CAST(hourcount AS BIGINT) AS hourcount, CAST(CASE WHEN sitecount BETWEEN 1 AND 5 THEN sitecount WHEN sitecount BETWEEN 6 AND 13 THEN 6 ELSE 0 END AS DOUBLE) AS sitenum,
  CAST(CASE WHEN bidcount BETWEEN 1 AND 3 THEN bidcount WHEN bidcount BETWEEN 4 AND 8 THEN 4 ELSE 0 END AS DOUBLE) AS bidnum,
  CAST(CASE WHEN bidcount / hourcount <= 2 THEN 0 WHEN bidcount / hourcount <= 5 THEN 1
            WHEN bidcount / hourcount <= 9 THEN 2 WHEN bidcount / hourcount <= 12 THEN 3
            WHEN bidcount / hourcount <= 50 THEN 4 ELSE 5 END AS INTEGER) AS bidhourrate,
  CAST(CASE WHEN sitecount / hourcount < 0.9 THEN 0 WHEN sitecount / hourcount <= 1.2 THEN 1
            WHEN sitecount / hourcount <= 2.0 THEN 2 ELSE 3 END AS INTEGER) AS sitehourrate FROM ccall),
pcstack AS (SELECT day, agsid, 'bidnum' AS feature, CAST(bidnum AS VARCHAR) AS category FROM candall UNION ALL SELECT day, agsid, 'hourcount' AS feature, CAST(hourcount AS VARCHAR) AS category FROM candall UNION ALL SELECT day, agsid, 'sitenum' AS feature, CAST(sitenum AS VARCHAR) AS category FROM candall UNION ALL SELECT day, agsid, 'bidhourrate' AS feature, CAST(bidhourrate AS VARCHAR) AS category FROM candall UNION ALL SELECT day, agsid, 'sitehourrate' AS feature, CAST(sitehourrate AS VARCHAR) AS category FROM candall),
pmatched AS (
  SELECT k.day, k.cid, c.agsid, count(m.category) AS known,
         sum(CASE WHEN m.slot IS NOT NULL THEN ln(m.theta_0) - ln(1 - m.theta_0) ELSE 0 END) AS d0,
         sum(CASE WHEN m.slot IS NOT NULL THEN ln(m.theta_1) - ln(1 - m.theta_1) ELSE 0 END) AS d1
  FROM pcstack c JOIN pchecks k ON c.day = k.day
  LEFT JOIN pmodel m ON m.day = k.day AND m.cid = k.cid AND m.feature = c.feature AND m.category = c.category
  GROUP BY k.day, k.cid, c.agsid
),
pscores AS (
  SELECT m.day, m.cid, m.agsid, 1 / (1 + exp((b.b1 + m.d1) - (b.b0 + m.d0))) AS p0
  FROM pmatched m JOIN pbase b ON b.day = m.day AND b.cid = m.cid WHERE m.known = 5
),
pranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, cid ORDER BY round(p0, 9), agsid) AS INTEGER) AS rank FROM pscores
)
SELECT r.cid, r.agsid, r.rank, '{X:MO!Y:LK!Z:01!C:' || r.cid || '!V:1!T:' || strftime(CAST(params.d AS DATE) + INTERVAL 1 DAY, '%y%m%d%H%M') || '}' AS tag
FROM pranked r, params WHERE r.rank <= 600000
