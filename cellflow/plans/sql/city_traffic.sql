-- Records, data bytes and call seconds per tower city.
SELECT t.City, count(*) AS cdr_count, CAST(coalesce(sum(c.bytes), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(CASE WHEN c.billingType = 'call' THEN c.duration END), 0) AS BIGINT) AS call_seconds
FROM decoded c LEFT JOIN towers t ON c.towerId = t.towerId
GROUP BY t.City
