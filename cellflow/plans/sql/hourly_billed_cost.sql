-- Billed cost and records per UTC event hour and billing type.
SELECT date_trunc('hour', eventDate) AS hour, billingType, count(*) AS cdr_count, sum(cost) AS cost,
       count(cost) AS priced_rows
FROM decoded WHERE eventDate IS NOT NULL GROUP BY 1, 2
