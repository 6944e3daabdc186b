-- Stretches of 30 or more days in which a station sent no valid reading.
WITH r AS (
  SELECT record_id, received_at, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
), valid AS (
  SELECT record_id, received_at, rec, substring(rec, 5, 6) || '-' || substring(rec, 11, 5) AS station_id,
         CAST(substring(rec, 88, 5) AS INTEGER) AS tenths, substring(rec, 93, 1) AS quality
  FROM r
  WHERE length(rec) >= 93 AND regexp_full_match(substring(rec, 88, 5), '[+-][0-9]{4}')
    AND substring(rec, 88, 5) <> '+9999' AND substring(rec, 93, 1) IN ('0', '1', '4', '5', '9')
), days AS (
  SELECT DISTINCT station_id, CAST(try_strptime(substring(rec, 16, 8), '%Y%m%d') AS DATE) AS day
  FROM valid WHERE regexp_full_match(substring(rec, 16, 8), '[0-9]{8}') AND try_strptime(substring(rec, 16, 8), '%Y%m%d') IS NOT NULL
), gaps AS (
  SELECT station_id, day AS stopped_on, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS resumed_on FROM days
), silent AS (
  SELECT *, CAST(CASE WHEN resumed_on IS NULL THEN (SELECT max(day) FROM days) - stopped_on
                      ELSE resumed_on - stopped_on - 1 END AS INTEGER) AS silent_days
  FROM gaps
), found AS (
  SELECT *, lag(resumed_on) OVER (PARTITION BY station_id ORDER BY stopped_on) AS since FROM silent WHERE silent_days >= 30
)
SELECT station_id, coalesce(since, (SELECT min(day) FROM days d WHERE d.station_id = f.station_id)) AS running_since,
       stopped_on, resumed_on, silent_days
FROM found f
