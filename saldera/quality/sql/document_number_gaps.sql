WITH serials AS (
    SELECT DISTINCT
        regexp_replace(document_number, '/[0-9]+$', '') AS series,
        CAST(regexp_extract(document_number, '[0-9]+$') AS BIGINT) AS serial
    FROM raw_ledger
    WHERE regexp_matches(document_number, '/[0-9]{1,18}$')
)
SELECT
    series,
    serial + 1 AS first_missing,
    lead(serial) OVER (PARTITION BY series ORDER BY serial) - 1 AS last_missing,
    last_missing - serial AS missing_count
FROM serials
QUALIFY missing_count > 0
