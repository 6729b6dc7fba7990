-- Tower totals over the messages that arrived from one hour after the earliest arrival hour on.
WITH s AS (SELECT * FROM decoded
           WHERE enqueued_time >= (SELECT date_trunc('hour', min(enqueued_time)) + INTERVAL 1 HOUR FROM decoded))
SELECT CAST(sum(s.bytes) AS BIGINT) AS total_bytes, count(*) AS event_count, t.Name
FROM s LEFT JOIN towers t ON s.towerId = t.towerId
GROUP BY t.Name
