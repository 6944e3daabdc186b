-- Joined visits, distinct visitors and distinct pages per readable age.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
)

SELECT u.age, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT v.user_name) AS BIGINT) AS visitors,
       CAST(count(DISTINCT v.page) AS BIGINT) AS pages
FROM u JOIN page_visits v ON v.user_name = u.user_name
WHERE u.age IS NOT NULL GROUP BY u.age
