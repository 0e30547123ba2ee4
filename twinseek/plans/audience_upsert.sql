WITH kept_lines AS (
  SELECT cid, day, f[1] AS agsid, f[2] AS tag FROM (
    SELECT cid, day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM audience_lines)
  WHERE len(f) = 2
),
members AS (SELECT DISTINCT cid, day, agsid FROM kept_lines WHERE agsid <> '')
SELECT cid, agsid, arg_max(tag, day || chr(1) || tag) AS tag, min(day) AS first_day, max(day) AS last_day
FROM (SELECT cid, day, agsid, max(tag) AS tag FROM kept_lines WHERE agsid <> '' GROUP BY cid, day, agsid)
GROUP BY cid, agsid
