-- Sessions of each user's distinct views; a pause of over 30 minutes starts a new one.
WITH v AS (
  SELECT DISTINCT visit_id, user_name, page, visited_at FROM page_visits WHERE user_name IS NOT NULL
), f AS (
  SELECT *, CASE WHEN visited_at <= lag(visited_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM v WINDOW w AS (PARTITION BY user_name ORDER BY visited_at, visit_id)
), s AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_name ORDER BY visited_at, visit_id) AS session FROM f
), o AS (
  SELECT *, row_number() OVER (PARTITION BY user_name, session ORDER BY visited_at, visit_id) AS first,
         row_number() OVER (PARTITION BY user_name, session ORDER BY visited_at DESC, visit_id DESC) AS last
  FROM s
)
SELECT user_name, min(visited_at) AS started_at, max(visited_at) AS ended_at,
       CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT page) AS BIGINT) AS pages,
       max(CASE WHEN first = 1 THEN page END) AS entry_page, max(CASE WHEN last = 1 THEN page END) AS exit_page
FROM o GROUP BY user_name, session
