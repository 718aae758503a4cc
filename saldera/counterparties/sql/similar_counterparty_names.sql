WITH cleaned AS (
    SELECT DISTINCT regexp_replace(lower(counterparty_name), '[^\pL\pN]', '', 'g') AS name
    FROM raw_ledger
),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, substring(name, unnest(range(1, length(name) - 1)), 3) AS piece FROM cleaned)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces a
JOIN pieces b ON a.piece = b.piece AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING similarity >= 0.75
