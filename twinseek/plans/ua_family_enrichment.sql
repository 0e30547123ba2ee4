WITH fam AS (
  SELECT u.ua, coalesce((SELECT arg_min(r.family, r.priority) FROM ua_rules r
                         WHERE u.ua IS NOT NULL AND regexp_matches(u.ua, r.pattern)), 'unknown') AS family
  FROM (SELECT DISTINCT ua FROM bid_log) u
)
SELECT f.ua, f.family, (SELECT count(*) FROM bid_log b WHERE b.ua IS NOT DISTINCT FROM f.ua) AS rows FROM fam f
