WITH conv_split AS (
  SELECT hour, cid AS cid_dir, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM conversion_log
),
conv AS (
  SELECT hour, cid_dir, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cid, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS evid,
         regexp_replace(f[24], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS channel, regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device, 1 AS label
  FROM conv_split WHERE len(f) >= 25
),
cs AS (SELECT DISTINCT cid_dir AS cid, agsid FROM conv),
sizes AS (SELECT cid, count(*) AS n FROM cs GROUP BY cid)
SELECT a.cid AS cid1, b.cid AS cid2, s1.n AS seeds1, s2.n AS seeds2, count(*) AS common
FROM cs a JOIN cs b ON a.agsid = b.agsid AND a.cid < b.cid
JOIN sizes s1 ON s1.cid = a.cid JOIN sizes s2 ON s2.cid = b.cid
GROUP BY a.cid, b.cid, s1.n, s2.n
