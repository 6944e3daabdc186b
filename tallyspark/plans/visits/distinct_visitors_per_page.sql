-- Rows and distinct non-NULL users per non-NULL page.
SELECT page, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT user_name) AS BIGINT) AS visitors
FROM page_visits WHERE page IS NOT NULL GROUP BY page
