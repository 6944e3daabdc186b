-- The ten words of each file with the largest count times log(files / files with the word).
WITH w AS (
  SELECT file_name, unnest(regexp_extract_all(lower(line), '[\p{L}\p{M}]+')) AS word FROM prose_lines
), c AS (
  SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt FROM w GROUP BY file_name, word
), s AS (
  SELECT *, CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS files FROM c
), t AS (
  SELECT *, round(cnt * ln((SELECT count(DISTINCT file_name) FROM prose_lines) / files), 6) AS score FROM s
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, cnt DESC, word) AS INTEGER) AS rnk FROM t
)
SELECT file_name, rnk, word, cnt, files, score FROM r WHERE rnk <= 10
