-- First and last activity, records and distinct towers per calling number.
SELECT fromNumber, min(eventDate) AS first_seen, max(eventDate) AS last_seen, count(*) AS records,
       count(DISTINCT towerId) AS towers
FROM decoded WHERE fromNumber IS NOT NULL GROUP BY fromNumber
