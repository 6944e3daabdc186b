-- Every user row with its status and whether its name is listed more than once.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
),
n AS (SELECT user_name, count(*) AS k FROM u WHERE user_name IS NOT NULL GROUP BY user_name)
SELECT u.user_name, u.age_text, u.age,
       CASE WHEN u.user_name IS NULL OR trim(u.user_name, ' ') = '' THEN 'missing_name'
            WHEN u.age IS NULL THEN 'bad_age' ELSE 'ok' END AS status,
       coalesce(n.k, 0) > 1 AS listed_twice
FROM u LEFT JOIN n ON n.user_name = u.user_name
