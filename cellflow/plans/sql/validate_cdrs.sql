-- Every message with its validity and the first failing rule.
WITH v AS (
    SELECT partition_id, sequence_number, enqueued_time,
        CASE
            WHEN towerId IS NULL AND eventDate IS NULL AND imei IS NULL AND fromNumber IS NULL AND toNumber IS NULL
                 AND billingType IS NULL AND duration IS NULL AND bytes IS NULL AND protocol IS NULL AND port IS NULL
                 AND uri IS NULL AND cost IS NULL THEN 'not_a_record'
            WHEN eventDate IS NULL THEN 'no_event_time'
            WHEN fromNumber IS NULL THEN 'no_caller'
            WHEN billingType IS NULL OR billingType NOT IN ('call', 'sms', 'data') THEN 'unknown_billing_type'
            WHEN (billingType = 'call' AND duration IS NULL) OR (billingType = 'data' AND bytes IS NULL) THEN 'no_measure'
        END AS reason
    FROM decoded
)
SELECT partition_id, sequence_number, enqueued_time, reason IS NULL AS valid, reason FROM v
