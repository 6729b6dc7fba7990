-- Calls whose window ended 600 seconds or more before the latest call of the intervals up to two earlier.
WITH calls AS (
    SELECT *, floor(epoch_us(enqueued_time) / 60000000) AS k, (floor(epoch_us(eventDate) / 600000000) + 1) * 600000000 AS w
    FROM decoded WHERE billingType = 'call' AND eventDate IS NOT NULL
), latest AS (
    SELECT k, epoch_us(max(eventDate)) AS m FROM calls GROUP BY k
), fronts AS (
    SELECT c.k, max(l.m) AS front FROM (SELECT DISTINCT k FROM calls) c JOIN latest l ON l.k <= c.k - 2 GROUP BY c.k
)
SELECT partition_id, sequence_number, enqueued_time, towerId, fromNumber, toNumber, eventDate, duration,
       make_timestamp(CAST(w AS BIGINT)) AS window_end, (front - w) / 1000000 AS delay_needed_seconds
FROM calls JOIN fronts USING (k)
WHERE w <= front - 600000000
