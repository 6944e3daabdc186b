-- Distinct visits and pages and the visit span per logged name, NULL included.
SELECT user_name, CAST(count(DISTINCT visit_id) AS BIGINT) AS views, CAST(count(DISTINCT page) AS BIGINT) AS pages,
       min(visited_at) AS first_at, max(visited_at) AS last_at
FROM page_visits GROUP BY user_name
