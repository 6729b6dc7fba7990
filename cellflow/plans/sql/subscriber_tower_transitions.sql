-- Tower-to-tower moves from consecutive records of each number in event-time order.
WITH r AS (
    SELECT fromNumber, towerId,
           lag(towerId) OVER (PARTITION BY fromNumber
                              ORDER BY eventDate, enqueued_time, partition_id, sequence_number) AS prev
    FROM decoded WHERE fromNumber IS NOT NULL AND towerId IS NOT NULL AND eventDate IS NOT NULL
)
SELECT prev AS from_tower, towerId AS to_tower, count(*) AS transitions, count(DISTINCT fromNumber) AS subscribers
FROM r WHERE prev IS NOT NULL AND prev <> towerId GROUP BY 1, 2
