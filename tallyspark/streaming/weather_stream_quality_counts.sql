-- Records per validation status.
WITH r AS (
  SELECT CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS rec
  FROM weather_records
)
SELECT CASE WHEN length(rec) < 93 OR substring(rec, 88, 1) NOT IN ('+', '-')
                 OR NOT regexp_full_match(substring(rec, 89, 4), '[0-9]{4}') THEN 'malformed'
            WHEN substring(rec, 88, 5) = '+9999' THEN 'missing'
            WHEN substring(rec, 93, 1) NOT IN ('0', '1', '4', '5', '9') THEN 'bad_quality'
            ELSE 'valid' END AS status,
       CAST(count(*) AS BIGINT) AS n
FROM r GROUP BY 1
