-- The latest valid record of each station and observation time, with the number of temperatures ever delivered.
WITH r AS (
  SELECT record_id, received_at, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
), timed AS (
  SELECT record_id, received_at, substring(rec, 5, 6) || '-' || substring(rec, 11, 5) AS station_id,
         try_strptime(substring(rec, 16, 12), '%Y%m%d%H%M') AS observed_at,
         CAST(substring(rec, 88, 5) AS INTEGER) AS tenths, substring(rec, 93, 1) AS quality
  FROM r
  WHERE length(rec) >= 93 AND regexp_full_match(substring(rec, 88, 5), '[+-][0-9]{4}')
    AND substring(rec, 88, 5) <> '+9999' AND substring(rec, 93, 1) IN ('0', '1', '4', '5', '9')
    AND regexp_full_match(substring(rec, 16, 12), '[0-9]{12}')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, observed_at ORDER BY received_at DESC, record_id DESC) AS turn
  FROM timed WHERE observed_at IS NOT NULL AND received_at IS NOT NULL
)
SELECT station_id, observed_at, any_value(record_id) FILTER (turn = 1) AS record_id, any_value(tenths) FILTER (turn = 1) AS tenths,
       any_value(quality) FILTER (turn = 1) AS quality, count(DISTINCT tenths) AS versions, min(received_at) AS first_received_at
FROM ranked GROUP BY station_id, observed_at
