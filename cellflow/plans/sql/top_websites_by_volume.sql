-- The 50 URIs with the most data bytes.
WITH t AS (
    SELECT uri, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes, count(*) AS data_rows
    FROM decoded WHERE billingType = 'data' AND uri IS NOT NULL GROUP BY uri
)
SELECT CAST(row_number() OVER (ORDER BY total_bytes DESC, uri) AS INTEGER) AS rank, uri, total_bytes, data_rows
FROM t ORDER BY rank LIMIT 50
