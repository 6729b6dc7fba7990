-- URIs holding at least 1% of the data records, with exact counts.
WITH u AS (
    SELECT uri, count(*) AS data_rows FROM decoded WHERE billingType = 'data' AND uri IS NOT NULL GROUP BY uri
)
SELECT uri, data_rows FROM u WHERE data_rows >= 0.01 * (SELECT sum(data_rows) FROM u)
