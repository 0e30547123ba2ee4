WITH kept_lines AS (
  SELECT cid, day, f[1] AS agsid, f[2] AS tag FROM (
    SELECT cid, day, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM audience_lines)
  WHERE len(f) = 2
),
members AS (SELECT DISTINCT cid, day, agsid FROM kept_lines WHERE agsid <> '')
SELECT cid, day, CAST(('0x' || substr(md5('42:' || agsid), 1, 8))::BIGINT % 5 AS INTEGER) AS wave,
       '-1' || chr(9) || chr(9) || agsid || chr(9) || replace(tag, ',', '!') || '|~|'
       || strftime(CAST((SELECT max(day) FROM audience_lines) AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS message
FROM kept_lines
