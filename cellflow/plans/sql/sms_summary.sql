-- Dated message count and first message time per sender and recipient.
SELECT min(c.eventDate) AS EventDate, 'sms' AS BillingType, c.fromNumber AS SubscriberNumber,
       c.toNumber AS CalledNumber, CAST(count(c.eventDate) AS BIGINT) AS SMSCount
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'sms'
GROUP BY c.fromNumber, c.toNumber
