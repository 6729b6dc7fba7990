-- Usage per subscriber segment and plan.
SELECT s.Segment, s.Plan, count(*) AS cdr_count,
       CAST(coalesce(sum(c.duration) FILTER (WHERE c.billingType = 'call'), 0) AS BIGINT) AS call_seconds,
       count(*) FILTER (WHERE c.billingType = 'sms') AS sms,
       CAST(coalesce(sum(c.bytes) FILTER (WHERE c.billingType = 'data'), 0) AS BIGINT) AS data_bytes
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
GROUP BY 1, 2
