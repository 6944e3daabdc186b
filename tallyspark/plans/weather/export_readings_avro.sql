-- Distinct station readings in degrees, the missing marker kept as 999.9.
WITH r AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec FROM weather_records
)
SELECT DISTINCT CASE WHEN regexp_full_match(substring(rec, 16, 4), '[0-9]{4}') THEN CAST(substring(rec, 16, 4) AS INTEGER) END AS year,
       CAST(CAST(substring(rec, 88, 5) AS INTEGER) / 10 AS FLOAT) AS temperature,
       substring(rec, 5, 6) || '-' || substring(rec, 11, 5) AS "stationId"
FROM r
WHERE length(rec) >= 93 AND regexp_full_match(substring(rec, 88, 5), '[+-][0-9]{4}')
  AND substring(rec, 93, 1) IN ('0', '1', '4', '5', '9')
