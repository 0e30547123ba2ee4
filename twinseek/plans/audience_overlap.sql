WITH kept_lines AS (
  SELECT cid, day, f[1] AS agsid, f[2] AS tag FROM (
    SELECT cid, day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM audience_lines)
  WHERE len(f) = 2
),
members AS (SELECT DISTINCT cid, day, agsid FROM kept_lines WHERE agsid <> ''),
sizes AS (SELECT day, cid, count(*) AS n FROM members GROUP BY day, cid)
SELECT a.day, a.cid AS cid1, b.cid AS cid2, a.n AS n1, b.n AS n2,
  (SELECT count(*) FROM members x JOIN members y ON x.agsid = y.agsid AND x.day = y.day
   WHERE x.day = a.day AND x.cid = a.cid AND y.cid = b.cid) AS common,
  (SELECT count(*) FROM members x JOIN members y ON x.agsid = y.agsid AND x.day = y.day
   WHERE x.day = a.day AND x.cid = a.cid AND y.cid = b.cid) / (a.n + b.n - (SELECT count(*) FROM members x JOIN members y ON x.agsid = y.agsid AND x.day = y.day
   WHERE x.day = a.day AND x.cid = a.cid AND y.cid = b.cid)) AS jaccard
FROM sizes a JOIN sizes b ON a.day = b.day AND a.cid < b.cid
