WITH conv_split AS (
  SELECT hour, cid AS cid_dir, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM conversion_log
),
conv AS (
  SELECT hour, cid_dir, regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cid, regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS agsid, regexp_replace(f[12], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS evid,
         regexp_replace(f[24], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS channel, regexp_replace(f[25], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS device, 1 AS label
  FROM conv_split WHERE len(f) >= 25
)
SELECT hour, cid_dir, cid, agsid, evid, channel, device, label FROM conv
