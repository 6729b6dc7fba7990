-- Closed ten-minute call windows, one document per (tower, window, caller, callee).
SELECT c.towerId,
       make_timestamp(CAST(floor(epoch_us(c.eventDate) / 600000000) AS BIGINT) * 600000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(c.eventDate) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end,
       c.fromNumber AS subscriberid, c.toNumber AS callednumber,
       min(c.eventDate) AS first_call, max(c.eventDate) AS last_call, CAST(sum(c.duration) AS BIGINT) AS callduration
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'call' AND c.eventDate IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
HAVING epoch_us(window_end) <= (SELECT epoch_us(max(eventDate)) FROM decoded WHERE billingType = 'call') - 600000000
