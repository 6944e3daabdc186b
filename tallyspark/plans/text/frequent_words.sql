-- Lower-cased words seen at least 25 times.
WITH tokens AS (
  SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS word FROM prose_lines
), counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word
)
SELECT word, cnt FROM counts WHERE cnt >= 25
