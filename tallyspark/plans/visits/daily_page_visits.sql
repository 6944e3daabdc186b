-- Distinct visits, visitors and pages per calendar day.
SELECT CAST(visited_at AS DATE) AS day, CAST(count(DISTINCT visit_id) AS BIGINT) AS views,
       CAST(count(DISTINCT user_name) AS BIGINT) AS visitors, CAST(count(DISTINCT page) AS BIGINT) AS pages
FROM page_visits GROUP BY CAST(visited_at AS DATE)
