-- Status of every record.
WITH r AS (
  SELECT record_id, source_file, received_at, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
), p AS (
  SELECT *,
         length(rec) AS line_len,
         CASE WHEN length(rec) >= 15 THEN substring(rec, 5, 6) || '-' || substring(rec, 11, 5) END AS station_id,
         CASE WHEN regexp_full_match(substring(rec, 16, 4), '[0-9]{4}')
              THEN CAST(substring(rec, 16, 4) AS INTEGER) END AS year,
         CASE WHEN length(rec) >= 92 AND regexp_full_match(trim(substring(rec, 88, 5), ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(substring(rec, 88, 5), ' ') AS INTEGER) END AS tenths,
         CASE WHEN length(rec) < 93 OR substring(rec, 88, 1) NOT IN ('+', '-')
                   OR NOT regexp_full_match(substring(rec, 89, 4), '[0-9]{4}') THEN 'malformed'
              WHEN substring(rec, 88, 5) = '+9999' THEN 'missing'
              WHEN substring(rec, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
              ELSE 'valid' END AS status
  FROM r
), raw AS (
  SELECT * FROM p WHERE line_len >= 92 AND year IS NOT NULL AND tenths IS NOT NULL
), present AS (
  SELECT * FROM raw WHERE tenths <> 9999
), valid AS (
  SELECT * FROM p WHERE status = 'valid' AND year IS NOT NULL
)
SELECT record_id, status FROM p
