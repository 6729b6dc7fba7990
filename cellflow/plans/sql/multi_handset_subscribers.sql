-- Numbers seen with two or more handsets, and when a second handset first appeared.
WITH r AS (SELECT * FROM decoded WHERE fromNumber IS NOT NULL AND imei IS NOT NULL),
first_row AS (
    SELECT fromNumber, arg_min(imei, (eventDate, imei)) AS imei0
    FROM r WHERE eventDate IS NOT NULL GROUP BY fromNumber
)
SELECT r.fromNumber, count(DISTINCT r.imei) AS handsets, count(*) AS records,
       min(r.eventDate) FILTER (WHERE r.imei <> f.imei0) AS first_seen_second
FROM r LEFT JOIN first_row f ON r.fromNumber = f.fromNumber
GROUP BY r.fromNumber HAVING count(DISTINCT r.imei) >= 2
