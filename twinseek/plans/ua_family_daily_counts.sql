WITH fam AS (
  SELECT u.ua, coalesce((SELECT arg_min(r.family, r.priority) FROM ua_rules r
                         WHERE u.ua IS NOT NULL AND regexp_matches(u.ua, r.pattern)), 'unknown') AS family
  FROM (SELECT DISTINCT ua FROM bid_log) u
)
SELECT b.dt, f.family, count(*) AS bids, count(DISTINCT b.aguserid) AS devices
FROM bid_log b JOIN fam f ON b.ua IS NOT DISTINCT FROM f.ua
WHERE b.app = false AND b.aguserid IS NOT NULL AND b.aguserid <> '' GROUP BY b.dt, f.family
