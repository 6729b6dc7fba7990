-- Subscriber summary of every UTC arrival hour, rows kept per hour.
WITH h AS (
    SELECT year(enqueued_time) AS Year, month(enqueued_time) AS Month, day(enqueued_time) AS Day,
           hour(enqueued_time) AS Hour, *
    FROM decoded
)
SELECT Year, Month, Day, Hour, min(c.eventDate) AS EventDate, 'call' AS BillingType, c.fromNumber AS SubscriberNumber,
       c.toNumber AS CalledNumber, CAST(sum(c.duration) AS BIGINT) AS CallDuration, CAST(NULL AS BIGINT) AS SMSCount,
       CAST(NULL AS VARCHAR) AS URI, CAST(NULL AS DOUBLE) AS MB, CAST(NULL AS DOUBLE) AS CostPerMB,
       CAST(NULL AS DOUBLE) AS URICost, CAST(NULL AS VARCHAR) AS Dataplan, CAST(NULL AS VARCHAR) AS DataOffer
FROM h c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'call'
GROUP BY Year, Month, Day, Hour, c.fromNumber, c.toNumber
UNION ALL
SELECT Year, Month, Day, Hour, min(c.eventDate), 'sms', c.fromNumber, c.toNumber, NULL, CAST(count(c.eventDate) AS BIGINT),
       NULL, NULL, NULL, NULL, NULL, NULL
FROM h c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'sms'
GROUP BY Year, Month, Day, Hour, c.fromNumber, c.toNumber
UNION ALL
SELECT Year, Month, Day, Hour, min(c.eventDate), 'data', c.fromNumber, NULL, NULL, NULL, c.uri, sum(c.bytes) / 1024.0,
       sum(d.costpermb), sum(c.bytes / 1024.0) * min(d.costpermb), '', d.offer
FROM h c
LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
LEFT JOIN dataspecials d ON c.uri = d.uri
WHERE c.billingType = 'data'
GROUP BY Year, Month, Day, Hour, c.fromNumber, c.uri, d.offer
