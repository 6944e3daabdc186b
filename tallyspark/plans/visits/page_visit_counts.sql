-- Rows per non-NULL page.
SELECT page, CAST(count(*) AS BIGINT) AS cnt FROM page_visits WHERE page IS NOT NULL GROUP BY page
