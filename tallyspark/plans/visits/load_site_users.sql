-- The user list with the age parsed as an integer.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
)
SELECT user_name, age FROM u
