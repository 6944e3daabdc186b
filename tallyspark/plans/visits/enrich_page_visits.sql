-- Each view once with its user's age; names match despite case and outer spaces.
WITH u AS (
  SELECT lower(trim(user_name, ' ')) AS name,
         CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(trim(age, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS age
  FROM site_users
), l AS (
  SELECT name, count(DISTINCT age) AS ages, min(age) AS age FROM u WHERE name <> '' GROUP BY name
), v AS (
  SELECT DISTINCT visit_id, user_name, page, visited_at, lower(trim(user_name, ' ')) AS name FROM page_visits
)
SELECT visit_id, user_name, page, visited_at, CASE WHEN ages = 1 THEN l.age END AS age,
       CASE WHEN v.name IS NULL OR v.name = '' THEN 'no_name'
            WHEN l.name IS NULL THEN 'unknown_user'
            WHEN ages > 1 THEN 'conflicting_age'
            WHEN ages = 0 THEN 'no_age' ELSE 'matched' END AS match_status
FROM v LEFT JOIN l ON v.name = l.name
