-- Per text file: lines, blank lines, words, longest line and last line number.
SELECT file_name,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(CASE WHEN rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''
                     THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
       CAST(coalesce(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))), 0) AS BIGINT) AS n_words,
       CAST(max(length(line)) AS INTEGER) AS max_chars,
       CAST(max(line_no) AS INTEGER) AS max_line_no
FROM prose_lines GROUP BY file_name
