-- Records that arrived more than 600 seconds after their event time.
SELECT partition_id, sequence_number, towerId, billingType, eventDate, enqueued_time,
       (epoch_us(enqueued_time) - epoch_us(eventDate)) / 1000000.0 AS delay_seconds
FROM decoded
WHERE eventDate IS NOT NULL AND (epoch_us(enqueued_time) - epoch_us(eventDate)) / 1000000.0 > 600
