-- Decoded CDRs of the earliest UTC arrival hour.
SELECT * FROM decoded
WHERE date_trunc('hour', enqueued_time) = (SELECT date_trunc('hour', min(enqueued_time)) FROM decoded)
