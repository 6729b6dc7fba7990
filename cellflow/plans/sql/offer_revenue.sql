-- Priced volume, revenue and subscribers per data offer.
WITH u AS (
    SELECT c.fromNumber AS SubscriberNumber, sum(c.bytes) / 1024.0 AS MB,
           sum(c.bytes / 1024.0) * min(d.costpermb) AS URICost, d.offer AS DataOffer
    FROM decoded c
    LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
    LEFT JOIN dataspecials d ON c.uri = d.uri
    WHERE c.billingType = 'data'
    GROUP BY c.fromNumber, c.uri, d.offer
)
SELECT DataOffer, sum(MB) AS MB, sum(URICost) AS revenue, count(DISTINCT SubscriberNumber) AS subscribers
FROM u WHERE DataOffer IS NOT NULL GROUP BY DataOffer
