-- Valid readings by station, year and month in every combination; NULL stands for all.
WITH r AS (
  SELECT record_id, received_at, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
), valid AS (
  SELECT record_id, received_at, rec, substring(rec, 5, 6) || '-' || substring(rec, 11, 5) AS station_id,
         CAST(substring(rec, 88, 5) AS INTEGER) AS tenths, substring(rec, 93, 1) AS quality
  FROM r
  WHERE length(rec) >= 93 AND regexp_full_match(substring(rec, 88, 5), '[+-][0-9]{4}')
    AND substring(rec, 88, 5) <> '+9999' AND substring(rec, 93, 1) IN ('0', '1', '4', '5', '9')
), monthly AS (
  SELECT station_id, CAST(substring(rec, 16, 4) AS INTEGER) AS year, CAST(substring(rec, 20, 2) AS INTEGER) AS month, tenths
  FROM valid WHERE regexp_full_match(substring(rec, 16, 6), '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT station_id, year, month, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT station_id) AS BIGINT) AS stations,
       sum(tenths) / (10 * count(*)) AS mean_temp, min(tenths) AS min_tenths, max(tenths) AS max_tenths
FROM (SELECT * FROM monthly) GROUP BY CUBE (station_id, year, month) HAVING count(*) > 0
