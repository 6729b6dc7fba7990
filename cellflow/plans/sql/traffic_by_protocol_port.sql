-- Data sessions and bytes per protocol and port.
SELECT protocol, port, count(*) AS data_rows, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM decoded WHERE billingType = 'data' GROUP BY protocol, port
