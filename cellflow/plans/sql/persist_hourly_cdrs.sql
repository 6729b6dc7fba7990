-- Decoded CDRs with their UTC arrival Year, Month, Day and Hour.
SELECT year(enqueued_time) AS Year, month(enqueued_time) AS Month, day(enqueued_time) AS Day,
       hour(enqueued_time) AS Hour, *
FROM decoded
