WITH params AS (
  SELECT (SELECT max(dt) FROM bid_log) AS d,
         (SELECT cid FROM conversion_log GROUP BY cid ORDER BY count(*) DESC, cid LIMIT 1) AS c
)
SELECT source, dt, aguserid, site, time, ip, browser, ua FROM bid_log, params
WHERE dt = params.d AND app = false AND aguserid IS NOT NULL
