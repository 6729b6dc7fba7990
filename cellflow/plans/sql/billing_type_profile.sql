-- Records per billing type exactly as decoded.
SELECT billingType, count(*) AS cdr_count, coalesce(billingType IN ('call', 'sms', 'data'), false) AS summarised
FROM decoded GROUP BY billingType
