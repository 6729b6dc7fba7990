-- Bodies delivered two or more times: copies, distinct messages and the first (partition, sequence).
SELECT arg_min(partition_id, (partition_id, sequence_number)) AS first_partition_id,
       arg_min(sequence_number, (partition_id, sequence_number)) AS first_sequence_number,
       count(*) AS copies, count(DISTINCT (partition_id, sequence_number)) AS messages
FROM cdr_feed GROUP BY body HAVING count(*) >= 2
