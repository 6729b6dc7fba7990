-- Per arrival hour and earlier event hour: the summary of everything that had arrived, for groups the hour adds to.
WITH c AS (
    SELECT date_trunc('hour', enqueued_time) AS a, date_trunc('hour', eventDate) AS e, * FROM decoded WHERE eventDate IS NOT NULL
), u AS (
    SELECT p.a AS ArrivalHour, p.e AS EventHour, c.*
    FROM (SELECT DISTINCT a, e FROM c WHERE a > e) p JOIN c ON c.e = p.e AND c.a <= p.a
)
SELECT ArrivalHour, EventHour, min(c.eventDate) AS EventDate, c.billingType AS BillingType, c.fromNumber AS SubscriberNumber,
       c.toNumber AS CalledNumber, CAST(CASE WHEN c.billingType = 'call' THEN sum(c.duration) END AS BIGINT) AS CallDuration,
       CAST(CASE WHEN c.billingType = 'sms' THEN count(*) END AS BIGINT) AS SMSCount,
       CAST(NULL AS VARCHAR) AS URI, CAST(NULL AS DOUBLE) AS MB, CAST(NULL AS DOUBLE) AS CostPerMB,
       CAST(NULL AS DOUBLE) AS URICost, CAST(NULL AS VARCHAR) AS Dataplan, CAST(NULL AS VARCHAR) AS DataOffer
FROM u c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType IN ('call', 'sms')
GROUP BY ArrivalHour, EventHour, c.billingType, c.fromNumber, c.toNumber
HAVING bool_or(c.a = ArrivalHour)
UNION ALL
SELECT ArrivalHour, EventHour, min(c.eventDate), 'data', c.fromNumber, NULL, NULL, NULL, c.uri, sum(c.bytes) / 1024.0,
       sum(d.costpermb), sum(c.bytes / 1024.0) * min(d.costpermb), '', d.offer
FROM u c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber LEFT JOIN dataspecials d ON c.uri = d.uri
WHERE c.billingType = 'data'
GROUP BY ArrivalHour, EventHour, c.fromNumber, c.uri, d.offer
HAVING bool_or(c.a = ArrivalHour)
