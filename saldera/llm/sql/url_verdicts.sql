WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        lower(regexp_extract(coalesce(url, ''), '://([^#]*)', 1)) AS address
    FROM pages
),
-- Rules of each kind are tried from the longest to the shortest.
fitted AS (
    SELECT
        *,
        CASE
            WHEN '.' || host LIKE '%.example.org' AND path LIKE '/en/1%' THEN 'example.org/en/1'
            WHEN '.' || host LIKE '%.example.org' AND path LIKE '/es/%' THEN 'example.org/es/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/de/%' THEN 'com/de/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/fr/%' THEN 'com/fr/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/%' THEN 'org/'
        END AS site_rule,
        CASE
            WHEN regexp_matches(address, '(?s)/docs/.*/login([^a-z0-9]|$)') THEN '/docs/*/login^'
            WHEN regexp_matches(address, '(^|[^a-z0-9])sessionid=') THEN '^sessionid='
            WHEN address LIKE '%/search?%q=%' THEN '/search?*q='
            WHEN address LIKE '%/wp-admin/%' THEN '/wp-admin/'
            WHEN regexp_matches(address, '(^|[^a-z0-9])casino([^a-z0-9]|$)') THEN '^casino^'
            WHEN regexp_matches(address, '/login([^a-z0-9]|$)') THEN '/login^'
            WHEN '.' || host LIKE '%.ads.%' THEN '||ads.'
            WHEN regexp_matches(address, '/cart([^a-z0-9]|$)') THEN '/cart^'
            WHEN address LIKE '%.exe' THEN '.exe|'
        END AS pattern_rule
    FROM parts
)
SELECT
    page_id,
    host,
    path,
    site_rule AS "rule",
    if(coalesce(site_rule, pattern_rule) NOT IN ('org/', 'com/fr/', '/docs/*/login^'), 'block', 'allow') AS verdict,
    pattern_rule
FROM fitted
