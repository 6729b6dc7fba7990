-- URIs with data usage and no offer carrying a rate.
SELECT uri, count(*) AS data_rows, sum(bytes) / 1024.0 AS MB
FROM decoded c
WHERE billingType = 'data' AND uri IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dataspecials d WHERE d.uri = c.uri AND d.costpermb IS NOT NULL)
GROUP BY uri
