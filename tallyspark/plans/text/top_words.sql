-- The 20 most frequent lower-cased words, ties by word.
WITH tokens AS (
  SELECT unnest(regexp_extract_all(lower(line), '[^ \t\n\r\f]+')) AS word FROM prose_lines
), counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rnk, word, cnt
FROM counts ORDER BY cnt DESC, word LIMIT 20
