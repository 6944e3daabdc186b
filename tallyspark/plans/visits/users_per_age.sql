-- Rows and distinct names per parsed age, NULL included.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
)

SELECT age, CAST(count(*) AS BIGINT) AS users, CAST(count(DISTINCT user_name) AS BIGINT) AS names
FROM u GROUP BY age
