-- Valid readings 15 degrees or more away from the station's last one within 6 hours before.
WITH r AS (
  SELECT record_id, received_at, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
), valid AS (
  SELECT record_id, received_at, rec, substring(rec, 5, 6) || '-' || substring(rec, 11, 5) AS station_id,
         CAST(substring(rec, 88, 5) AS INTEGER) AS tenths, substring(rec, 93, 1) AS quality
  FROM r
  WHERE length(rec) >= 93 AND regexp_full_match(substring(rec, 88, 5), '[+-][0-9]{4}')
    AND substring(rec, 88, 5) <> '+9999' AND substring(rec, 93, 1) IN ('0', '1', '4', '5', '9')
), timed AS (
  SELECT record_id, station_id, try_strptime(substring(rec, 16, 12), '%Y%m%d%H%M') AS observed_at, tenths
  FROM valid WHERE regexp_full_match(substring(rec, 16, 12), '[0-9]{12}')
), times AS (
  SELECT station_id, observed_at, max(record_id) AS record_id, arg_max(tenths, record_id) AS tenths
  FROM timed WHERE observed_at IS NOT NULL GROUP BY ALL
), before AS (
  SELECT station_id, observed_at, lag(record_id) OVER w AS previous_record_id, lag(observed_at) OVER w AS previous_at,
         lag(tenths) OVER w AS previous_tenths
  FROM times WINDOW w AS (PARTITION BY station_id ORDER BY observed_at)
)
SELECT record_id, station_id, observed_at, tenths, previous_record_id, previous_at, previous_tenths
FROM timed JOIN before USING (station_id, observed_at)
WHERE observed_at <= previous_at + INTERVAL 6 HOUR AND abs(tenths - previous_tenths) >= 150
