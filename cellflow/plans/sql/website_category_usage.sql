-- Data rows, bytes and distinct users per website category.
SELECT w.Category, count(*) AS data_rows, CAST(sum(c.bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT c.fromNumber) AS users
FROM decoded c LEFT JOIN websites w ON c.uri = w.uri
WHERE c.billingType = 'data' GROUP BY w.Category
