WITH params AS (
  SELECT (SELECT max(dt) FROM bid_log) AS d,
         (SELECT cid FROM conversion_log GROUP BY cid ORDER BY count(*) DESC, cid LIMIT 1) AS c
),
fam AS (
  SELECT u.ua, coalesce((SELECT arg_min(r.family, r.priority) FROM ua_rules r
                         WHERE u.ua IS NOT NULL AND regexp_matches(u.ua, r.pattern)), 'unknown') AS family
  FROM (SELECT DISTINCT ua FROM bid_log) u
),
vocab AS (
  SELECT family, row_number() OVER (ORDER BY rows DESC, family) - 1 AS idx FROM (
    SELECT f.family, count(*) AS rows FROM bid_log b JOIN fam f ON b.ua IS NOT DISTINCT FROM f.ua, params
    WHERE b.dt = params.d GROUP BY f.family)
)
SELECT DISTINCT b.aguserid, CAST(v.idx AS INTEGER) AS slot
FROM bid_log b JOIN fam f ON b.ua IS NOT DISTINCT FROM f.ua JOIN vocab v ON v.family = f.family, params
WHERE b.dt = params.d AND b.app = false AND b.aguserid IS NOT NULL AND b.aguserid <> '' AND v.idx < 50
