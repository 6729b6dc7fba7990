-- Total call duration and first call time per caller and called number; each call counted once per
-- subscriber-list row of its caller (once if unlisted).
SELECT min(c.eventDate) AS EventDate, 'call' AS BillingType, c.fromNumber AS SubscriberNumber,
       c.toNumber AS CalledNumber, CAST(sum(c.duration) AS BIGINT) AS CallDuration
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'call'
GROUP BY c.fromNumber, c.toNumber
