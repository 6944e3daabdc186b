-- The five pages most often viewed within 30 minutes right after each page.
WITH v AS (
  SELECT DISTINCT visit_id, user_name, page, visited_at FROM page_visits
  WHERE user_name IS NOT NULL AND page IS NOT NULL
), n AS (
  SELECT page, lead(page) OVER w AS next_page, visited_at, lead(visited_at) OVER w AS next_at
  FROM v WINDOW w AS (PARTITION BY user_name ORDER BY visited_at, visit_id)
), c AS (
  SELECT page, next_page, CAST(count(*) AS BIGINT) AS cnt FROM n
  WHERE next_at <= visited_at + INTERVAL 30 MINUTE AND next_page <> page GROUP BY page, next_page
), r AS (
  SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY cnt DESC, next_page) AS INTEGER) AS rnk,
         next_page, cnt, cnt / sum(cnt) OVER (PARTITION BY page) AS share
  FROM c
)
SELECT page, rnk, next_page, cnt, share FROM r WHERE rnk <= 5
