-- Pairs of different numbers with calls in both directions.
WITH c AS (
    SELECT * FROM decoded
    WHERE billingType = 'call' AND fromNumber IS NOT NULL AND toNumber IS NOT NULL AND fromNumber <> toNumber
)
SELECT least(fromNumber, toNumber) AS number_a, greatest(fromNumber, toNumber) AS number_b,
       count(*) FILTER (WHERE fromNumber < toNumber) AS calls_a_to_b,
       count(*) FILTER (WHERE fromNumber > toNumber) AS calls_b_to_a,
       CAST(coalesce(sum(duration), 0) AS BIGINT) AS seconds_total
FROM c GROUP BY 1, 2
HAVING count(*) FILTER (WHERE fromNumber < toNumber) > 0 AND count(*) FILTER (WHERE fromNumber > toNumber) > 0
