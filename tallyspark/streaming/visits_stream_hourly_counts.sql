-- Distinct visits and distinct named visitors per clock hour of visit time.
SELECT date_trunc('hour', visited_at) AS window_start,
       CAST(count(DISTINCT visit_id) AS BIGINT) AS views,
       CAST(count(DISTINCT user_name) AS BIGINT) AS visitors
FROM page_visits GROUP BY 1
