-- One decoded record per distinct message body.
SELECT towerId, eventDate, imei, fromNumber, toNumber, billingType, duration, bytes, protocol, port, uri, cost
FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY partition_id, sequence_number) AS r FROM decoded_feed)
WHERE r = 1
