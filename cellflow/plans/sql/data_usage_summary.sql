-- Priced data usage per subscriber, URI and offer; every (subscriber row, offer row) pairing contributes.
SELECT min(c.eventDate) AS EventDate, 'data' AS BillingType, c.fromNumber AS SubscriberNumber, c.uri AS URI,
       sum(c.bytes) / 1024.0 AS MB, sum(d.costpermb) AS CostPerMB,
       sum(c.bytes / 1024.0) * min(d.costpermb) AS URICost, '' AS Dataplan, d.offer AS DataOffer
FROM decoded c
LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
LEFT JOIN dataspecials d ON c.uri = d.uri
WHERE c.billingType = 'data'
GROUP BY c.fromNumber, c.uri, d.offer
