-- Messages that decode into no CDR field, with their raw bytes.
SELECT partition_id, sequence_number, enqueued_time, body
FROM decoded_feed
WHERE towerId IS NULL AND eventDate IS NULL AND imei IS NULL AND fromNumber IS NULL AND toNumber IS NULL
  AND billingType IS NULL AND duration IS NULL AND bytes IS NULL AND protocol IS NULL AND port IS NULL
  AND uri IS NULL AND cost IS NULL
