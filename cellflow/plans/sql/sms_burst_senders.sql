-- Senders with at least 20 messages in one epoch-aligned ten-minute window.
SELECT fromNumber,
       make_timestamp(CAST(floor(epoch_us(eventDate) / 600000000) AS BIGINT) * 600000000) AS window_start,
       count(*) AS sms_count, count(DISTINCT toNumber) AS recipients
FROM decoded WHERE billingType = 'sms' AND fromNumber IS NOT NULL AND eventDate IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
