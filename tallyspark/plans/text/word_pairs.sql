-- Neighbouring words of a line seen at least 25 times, against what their own counts suggest.
WITH l AS (
  SELECT regexp_extract_all(lower(line), '[^ \t\n\r\f]+') AS words FROM prose_lines
), w AS (
  SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM l) GROUP BY word
), p AS (
  SELECT unnest(list_zip(words[:-2], words[2:])) AS pair FROM l WHERE len(words) > 1
), c AS (
  SELECT pair[1] AS first_word, pair[2] AS second_word, CAST(count(*) AS BIGINT) AS cnt
  FROM p GROUP BY 1, 2 HAVING count(*) >= 25
)
SELECT first_word, second_word, cnt,
       CAST(cnt AS DOUBLE) * (SELECT sum(n) FROM w) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM c JOIN w a ON a.word = first_word JOIN w b ON b.word = second_word
