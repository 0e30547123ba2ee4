WITH conv_split AS (
  SELECT cid, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM conversion_log
),
conv AS (
  SELECT DISTINCT cid, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid,
         regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS evid,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS said
  FROM conv_split WHERE len(f) >= 25
),
dated AS (
  SELECT cid, agsid, evid, TRY_CAST(said AS TIMESTAMP) AS converted_at FROM conv
  WHERE regexp_full_match(said, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND TRY_CAST(said AS TIMESTAMP) IS NOT NULL
),
idmap_split AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM id_map_log),
holders AS (
  SELECT DISTINCT regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS aguserid
  FROM idmap_split WHERE len(f) >= 2
),
seen AS (SELECT DISTINCT a.cid, h.agsid, a.ad_id, a.day, a.shown_at FROM ad_log a JOIN holders h USING (aguserid) WHERE aguserid <> ''),
credited AS (
  SELECT d.cid, d.agsid, d.evid, d.converted_at, count(DISTINCT s.ad_id) AS ads,
         max({'shown_at': s.shown_at, 'ad_id': s.ad_id, 'day': s.day}) FILTER (s.ad_id IS NOT NULL) AS last
  FROM dated d LEFT JOIN seen s ON s.cid = d.cid AND s.agsid = d.agsid AND s.shown_at <= d.converted_at
  GROUP BY d.cid, d.agsid, d.evid, d.converted_at
),
bought AS (SELECT cid, day, count(*) AS ads, sum(cost)::BIGINT AS cost FROM (SELECT DISTINCT * FROM ad_log) GROUP BY cid, day),
reached AS (SELECT cid, day, count(DISTINCT agsid) AS people FROM seen GROUP BY cid, day),
led_to AS (
  SELECT cid, last.day AS day, count(*) AS conversions, count(DISTINCT agsid) AS converters FROM credited WHERE ads > 0 GROUP BY cid, last.day
)
SELECT cid, day, ads, coalesce(people, 0) AS people, cost, coalesce(conversions, 0) AS conversions,
       coalesce(converters, 0) AS converters, cost / conversions AS cost_per_conversion
FROM bought LEFT JOIN reached USING (cid, day) LEFT JOIN led_to USING (cid, day)
