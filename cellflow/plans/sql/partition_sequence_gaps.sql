-- Per hub partition: sequence range, distinct sequence numbers and how many are missing.
SELECT partition_id, min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
       count(DISTINCT sequence_number) AS messages,
       max(sequence_number) - min(sequence_number) + 1 - count(DISTINCT sequence_number) AS missing
FROM cdr_feed GROUP BY partition_id
