-- Daily usage per calling number (UTC day).
SELECT fromNumber, CAST(eventDate AS DATE) AS day,
       count(*) FILTER (WHERE billingType = 'call') AS calls,
       CAST(coalesce(sum(duration) FILTER (WHERE billingType = 'call'), 0) AS BIGINT) AS call_seconds,
       count(*) FILTER (WHERE billingType = 'sms') AS sms,
       CAST(coalesce(sum(bytes) FILTER (WHERE billingType = 'data'), 0) AS BIGINT) AS data_bytes,
       coalesce(sum(cost), 0) AS cost
FROM decoded WHERE fromNumber IS NOT NULL AND eventDate IS NOT NULL GROUP BY 1, 2
