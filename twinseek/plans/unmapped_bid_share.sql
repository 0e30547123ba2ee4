WITH idmap_split AS (
  SELECT day, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log
),
all_pairs AS (
  SELECT DISTINCT day, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid FROM idmap_split WHERE len(f) >= 2
),
pd AS (SELECT dt, aguserid, count(*) AS n FROM bid_log WHERE app = false AND aguserid IS NOT NULL AND aguserid <> '' GROUP BY dt, aguserid),
k AS (SELECT pd.*, EXISTS (SELECT 1 FROM all_pairs p WHERE p.day = pd.dt AND p.aguserid = pd.aguserid) AS known FROM pd)
SELECT dt, CAST(sum(n) AS BIGINT) AS bids, CAST(sum(CASE WHEN known THEN n ELSE 0 END) AS BIGINT) AS mapped,
       CAST(sum(CASE WHEN NOT known THEN n ELSE 0 END) AS BIGINT) AS unmapped,
       CAST(count(*) FILTER (WHERE NOT known) AS BIGINT) AS unmapped_ids
FROM k GROUP BY dt
