-- One row per visit id: earliest copy, then smallest page, then user name, NULLs last.
SELECT visit_id, user_name, page, visited_at FROM (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY visited_at, page NULLS LAST,
                                                        user_name NULLS LAST) AS k
  FROM page_visits) WHERE k = 1
