-- Words after deleting CR, turning tabs to spaces and splitting at space, quote, comma, parentheses, star.
WITH tokens AS (
  SELECT unnest(regexp_extract_all(replace(replace(line, chr(13), ''), chr(9), ' '), '[^ ",()*]+')) AS word
  FROM prose_lines
)
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word
