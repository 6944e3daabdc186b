-- Every whitespace-split token with its line id and 1-based position.
WITH arrays AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                   ELSE string_split_regex(rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END AS words
  FROM prose_lines
)
SELECT line_id, CAST(pos AS INTEGER) AS pos, words[pos] AS word
FROM arrays, range(1, len(words) + 1) AS r(pos)
