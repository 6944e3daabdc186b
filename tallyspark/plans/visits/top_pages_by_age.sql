-- The five pages most visited by users aged 18 to 25, counting joined visits.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
),
c AS (
  SELECT v.page, CAST(count(*) AS BIGINT) AS cnt
  FROM u JOIN page_visits v ON v.user_name = u.user_name
  WHERE u.age BETWEEN 18 AND 25 AND v.page IS NOT NULL GROUP BY v.page
)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, page) AS INTEGER) AS rnk, page, cnt
FROM c ORDER BY cnt DESC, page LIMIT 5
