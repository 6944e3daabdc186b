-- For each readable age, the five pages its users visit most.
WITH u AS (
  SELECT user_name, age AS age_text,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(age, ' ') AS INTEGER)
            WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+[.][0-9]+')
            THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
),
c AS (
  SELECT u.age, v.page, CAST(count(*) AS BIGINT) AS cnt
  FROM u JOIN page_visits v ON v.user_name = u.user_name
  WHERE u.age IS NOT NULL AND v.page IS NOT NULL GROUP BY u.age, v.page
), r AS (
  SELECT age, CAST(row_number() OVER (PARTITION BY age ORDER BY cnt DESC, page) AS INTEGER) AS rnk, page, cnt FROM c
)
SELECT * FROM r WHERE rnk <= 5
