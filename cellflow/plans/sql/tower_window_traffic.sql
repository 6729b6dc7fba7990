-- Closed ten-minute tower windows: window end at or before the latest event time minus 600 seconds.
SELECT towerId,
       make_timestamp(CAST(floor(epoch_us(eventDate) / 600000000) AS BIGINT) * 600000000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(eventDate) / 600000000) AS BIGINT) * 600000000 + 600000000) AS window_end,
       count(*) AS cdr_count, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM decoded WHERE eventDate IS NOT NULL GROUP BY 1, 2, 3
HAVING epoch_us(window_end) <= (SELECT epoch_us(max(eventDate)) FROM decoded) - 600000000
