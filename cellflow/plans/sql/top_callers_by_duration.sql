-- The 100 callers with the most call seconds.
WITH t AS (
    SELECT fromNumber, CAST(coalesce(sum(duration), 0) AS BIGINT) AS call_seconds, count(*) AS calls
    FROM decoded WHERE billingType = 'call' AND fromNumber IS NOT NULL GROUP BY fromNumber
)
SELECT CAST(row_number() OVER (ORDER BY call_seconds DESC, fromNumber) AS INTEGER) AS rank, fromNumber, call_seconds, calls
FROM t ORDER BY rank LIMIT 100
