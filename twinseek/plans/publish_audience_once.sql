WITH staged_key AS (
  SELECT cid AS fc, day AS fd FROM audience_lines GROUP BY cid, day ORDER BY count(*) DESC, cid, day LIMIT 1
),
staged AS (
  SELECT f[1] AS agsid, f[2] AS tag, fd FROM (
    SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f, fd
    FROM audience_lines JOIN staged_key ON cid = fc AND day = fd)
  WHERE len(f) = 2
)
SELECT message FROM (SELECT CAST(('0x' || substr(md5('42:' || agsid), 1, 8))::BIGINT % 5 AS INTEGER) AS wave,
       '-1' || chr(9) || chr(9) || agsid || chr(9) || replace(tag, ',', '!') || '|~|'
       || strftime(CAST(fd AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS message
FROM staged)
