-- Keyword matches ('hadoop', 'java') per text file, ignoring case and non-letters.
WITH tokens AS (
  SELECT file_name,
         unnest(string_split_regex(lower(regexp_replace(line, '[^A-Za-z \t\n\x0B\f\r]+', '', 'g')),
                                   '[ \t\n\x0B\f\r]+')) AS word
  FROM prose_lines
)
SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt FROM tokens
WHERE word IN ('hadoop', 'java') GROUP BY file_name, word
