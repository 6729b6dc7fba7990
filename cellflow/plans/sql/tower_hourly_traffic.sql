-- Hourly load per tower by UTC event hour.
SELECT towerId, date_trunc('hour', eventDate) AS hour, count(*) AS cdr_count,
       count(*) FILTER (WHERE billingType = 'call') AS calls,
       CAST(coalesce(sum(duration) FILTER (WHERE billingType = 'call'), 0) AS BIGINT) AS call_seconds,
       count(*) FILTER (WHERE billingType = 'sms') AS sms,
       CAST(coalesce(sum(bytes) FILTER (WHERE billingType = 'data'), 0) AS BIGINT) AS data_bytes
FROM decoded WHERE eventDate IS NOT NULL
GROUP BY 1, 2
