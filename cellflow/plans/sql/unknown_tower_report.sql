-- Tower codes in the feed missing from the tower list.
SELECT towerId, count(*) AS cdr_count, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(eventDate) AS first_seen, max(eventDate) AS last_seen
FROM decoded c
WHERE towerId IS NOT NULL AND NOT EXISTS (SELECT 1 FROM towers t WHERE t.towerId = c.towerId)
GROUP BY towerId
