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
devices AS (
  SELECT DISTINCT dt AS day, aguserid FROM bid_log
  WHERE app = false AND aguserid <> '' AND regexp_matches(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,9}$')
    AND TRY_CAST(regexp_replace(split_part(string_split(time, ' ')[2], ':', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) BETWEEN 0 AND 23
),
candidates AS (SELECT DISTINCT p.day, p.agsid FROM pairs p JOIN devices USING (day, aguserid)),
lines AS (SELECT cid, day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM audience_lines),
tagged AS (SELECT DISTINCT cid, day, f[1] AS agsid FROM lines WHERE len(f) = 2 AND f[1] <> ''),
files AS (SELECT DISTINCT cid, day FROM tagged),
first AS (SELECT cid, agsid, min(converted) AS converted FROM conv GROUP BY cid, agsid),
of_tagged AS (
  SELECT t.cid, t.day, count(*) AS tagged, count(*) FILTER (converted <= day) AS already, count(*) FILTER (converted > day) AS converted
  FROM tagged t LEFT JOIN first USING (cid, agsid) GROUP BY t.cid, t.day
),
of_others AS (
  SELECT f.cid, f.day, count(c.agsid) AS others, count(*) FILTER (c.agsid IS NOT NULL AND converted > f.day) AS others_converted
  FROM files f LEFT JOIN (
    SELECT f.cid, c.day, c.agsid, p.converted FROM candidates c JOIN files f USING (day)
    LEFT JOIN first p ON p.cid = f.cid AND p.agsid = c.agsid
    WHERE (p.converted IS NULL OR p.converted > c.day)
      AND NOT EXISTS (SELECT 1 FROM tagged t WHERE t.cid = f.cid AND t.day = c.day AND t.agsid = c.agsid)
  ) c ON c.cid = f.cid AND c.day = f.day
  GROUP BY f.cid, f.day
)
SELECT cid, day, tagged, already, converted, others, others_converted,
       (converted / nullif(tagged - already, 0)) / nullif(others_converted / nullif(others, 0), 0) AS lift
FROM of_tagged JOIN of_others USING (cid, day)
