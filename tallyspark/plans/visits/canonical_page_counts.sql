-- Views and distinct logged spellings per canonical page.
WITH p AS (
  SELECT page,
         regexp_full_match(page, '([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?') AS is_url,
         lower(regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$', 1)) AS scheme,
         lower(regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$', 2)) AS host,
         regexp_replace(regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$', 3),
                        '/+$', '') AS path,
         array_to_string(list_filter(string_split(
             substring(regexp_extract(page, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$', 4), 2),
             '&'), lambda p: NOT regexp_full_match(p, '(utm_[^=]*|fbclid|gclid)(=.*)?')), '&') AS params
  FROM page_visits WHERE page IS NOT NULL
), c AS (
  SELECT page AS raw,
         CASE WHEN is_url THEN (CASE WHEN scheme = 'http' THEN 'https' ELSE scheme END) || '://' || host
                               || (CASE WHEN path = '' THEN '/' ELSE path END)
                               || (CASE WHEN params = '' THEN '' ELSE '?' || params END)
              ELSE page END AS page
  FROM p
)
SELECT page, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT raw) AS BIGINT) AS variants
FROM c GROUP BY page
