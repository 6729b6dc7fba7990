-- Ten-minute call summary in the document layout: first and last call time as millisecond UTC text.
SELECT strftime(min(c.eventDate), '%Y-%m-%dT%H:%M:%S.%gZ') AS windowstart,
       strftime(max(c.eventDate), '%Y-%m-%dT%H:%M:%S.%gZ') AS windowend,
       'call' AS billingtype, c.fromNumber AS subscriberid, c.toNumber AS callednumber,
       CAST(sum(c.duration) AS BIGINT) AS callduration, CAST(NULL AS BIGINT) AS smscount, CAST(NULL AS VARCHAR) AS uri,
       CAST(NULL AS DOUBLE) AS mb, CAST(NULL AS DOUBLE) AS costpermb, CAST(NULL AS DOUBLE) AS uricost,
       CAST(NULL AS VARCHAR) AS dataoffer
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
WHERE c.billingType = 'call' AND c.eventDate IS NOT NULL
GROUP BY c.towerId, c.fromNumber, c.toNumber, floor(epoch_us(c.eventDate) / 600000000)
