-- Distinct whitespace-split tokens per text file; 0 for a file without tokens.
WITH tokens AS (
  SELECT file_name, unnest(CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
                   ELSE string_split_regex(rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '[ \t\n\x0B\f\r]+') END) AS word
  FROM prose_lines
)
SELECT f.file_name, CAST(count(DISTINCT t.word) AS BIGINT) AS cnt
FROM (SELECT DISTINCT file_name FROM prose_lines) f
LEFT JOIN tokens t ON t.file_name IS NOT DISTINCT FROM f.file_name
GROUP BY f.file_name
