-- Share of calls, messages, data and other records per tower.
SELECT towerId, count(*) AS cdr_count,
       count(*) FILTER (WHERE billingType = 'call') / count(*) AS call_share,
       count(*) FILTER (WHERE billingType = 'sms') / count(*) AS sms_share,
       count(*) FILTER (WHERE billingType = 'data') / count(*) AS data_share,
       count(*) FILTER (WHERE billingType IS NULL OR billingType NOT IN ('call', 'sms', 'data')) / count(*) AS other_share
FROM decoded GROUP BY towerId
