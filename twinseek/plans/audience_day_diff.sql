WITH kept_lines AS (
  SELECT cid, day, f[1] AS agsid, f[2] AS tag FROM (
    SELECT cid, day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM audience_lines)
  WHERE len(f) = 2
),
members AS (SELECT DISTINCT cid, day, agsid FROM kept_lines WHERE agsid <> ''),
days AS (SELECT cid, day, lag(day) OVER (PARTITION BY cid ORDER BY day) AS prev FROM (SELECT DISTINCT cid, day FROM members))
SELECT d.cid, d.day,
  (SELECT count(*) FROM members m WHERE m.cid = d.cid AND m.day = d.day AND m.agsid NOT IN (SELECT agsid FROM members q WHERE q.cid = d.cid AND q.day = d.prev)) AS added,
  (SELECT count(*) FROM members q WHERE q.cid = d.cid AND q.day = d.prev AND q.agsid NOT IN (SELECT agsid FROM members m WHERE m.cid = d.cid AND m.day = d.day)) AS removed,
  (SELECT count(*) FROM members m WHERE m.cid = d.cid AND m.day = d.day AND m.agsid IN (SELECT agsid FROM members q WHERE q.cid = d.cid AND q.day = d.prev)) AS kept
FROM days d
