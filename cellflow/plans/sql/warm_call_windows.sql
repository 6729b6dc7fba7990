-- Closed ten-minute call windows: window end at or before the latest call time minus 600 seconds.
WITH w AS (
    SELECT c.towerId, c.fromNumber, c.toNumber, floor(epoch_us(c.eventDate) / 600000000) AS k,
           min(c.eventDate) AS first_call, max(c.eventDate) AS last_call, CAST(sum(c.duration) AS BIGINT) AS callduration
    FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
    WHERE c.billingType = 'call' AND c.eventDate IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT strftime(first_call, '%Y-%m-%dT%H:%M:%S.%gZ') AS windowstart, strftime(last_call, '%Y-%m-%dT%H:%M:%S.%gZ') AS windowend,
       'call' AS billingtype, fromNumber AS subscriberid, toNumber AS callednumber, callduration,
       CAST(NULL AS BIGINT) AS smscount, CAST(NULL AS VARCHAR) AS uri, CAST(NULL AS DOUBLE) AS mb,
       CAST(NULL AS DOUBLE) AS costpermb, CAST(NULL AS DOUBLE) AS uricost, CAST(NULL AS VARCHAR) AS dataoffer
FROM w
WHERE (k + 1) * 600000000 <= (SELECT epoch_us(max(eventDate)) FROM decoded WHERE billingType = 'call') - 600000000
