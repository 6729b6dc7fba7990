-- Listed numbers with no record in the feed, as caller or called party.
SELECT s.SubscriberNumber, count(*) AS listed_rows
FROM subscribers s
WHERE s.SubscriberNumber IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM decoded c WHERE c.fromNumber = s.SubscriberNumber OR c.toNumber = s.SubscriberNumber)
GROUP BY s.SubscriberNumber
