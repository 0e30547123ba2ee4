WITH conv_split AS (
  SELECT cid AS cid_dir, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM conversion_log
),
conv AS (
  SELECT cid_dir AS cid, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid,
         left(regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 10) AS converted
  FROM conv_split WHERE len(f) >= 25
),
idmap_split AS (
  SELECT day, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log
),
pairs AS (
  SELECT DISTINCT day, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid
  FROM idmap_split WHERE len(f) >= 2
),
visits AS (
  SELECT DISTINCT p.agsid, b.site
  FROM pairs p JOIN bid_log b ON b.dt = p.day AND b.aguserid = p.aguserid
  WHERE b.app = false AND b.aguserid <> ''
),
converters AS (SELECT DISTINCT cid, agsid FROM conv),
active AS (SELECT cid, count(DISTINCT agsid) AS n FROM converters JOIN visits USING (agsid) GROUP BY cid),
people AS (SELECT site, count(*) AS people FROM visits GROUP BY site),
found AS (SELECT cid, site, count(*) AS converters FROM converters JOIN visits USING (agsid) GROUP BY cid, site)
SELECT cid, f.site, converters, people,
       (converters / n) / (people / (SELECT count(DISTINCT agsid) FROM visits)) AS lift
FROM found f JOIN people p ON f.site IS NOT DISTINCT FROM p.site JOIN active USING (cid)
