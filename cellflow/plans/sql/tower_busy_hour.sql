-- Each tower's busiest UTC event hour, earliest on ties.
WITH hourly AS (
    SELECT towerId, date_trunc('hour', eventDate) AS hour, count(*) AS n
    FROM decoded WHERE towerId IS NOT NULL AND eventDate IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY towerId ORDER BY n DESC, hour) AS r,
           sum(n) OVER (PARTITION BY towerId) AS total
    FROM hourly
)
SELECT towerId, hour AS busy_hour, n AS busy_hour_rows, CAST(total AS BIGINT) AS total_rows FROM ranked WHERE r = 1
