-- Whitespace-split word counts as key/value records with a 32-bit value.
WITH tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                   ELSE string_split_regex(rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END) AS word
  FROM prose_lines
)
SELECT word AS key, CAST(count(*) AS INTEGER) AS value FROM tokens GROUP BY word
