-- Calling numbers missing from the subscriber list.
SELECT fromNumber, count(*) AS cdr_count, min(eventDate) AS first_seen, max(eventDate) AS last_seen
FROM decoded c
WHERE fromNumber IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.SubscriberNumber = c.fromNumber)
GROUP BY fromNumber
