-- Visits whose user name matches no listed user, per logged name.
SELECT user_name, CAST(count(*) AS BIGINT) AS visits FROM page_visits v
WHERE v.user_name IS NULL OR NOT EXISTS (SELECT 1 FROM site_users s WHERE s.user_name = v.user_name)
GROUP BY user_name
