-- Calls and seconds per call-length bucket.
SELECT CASE WHEN duration < 0 THEN 'negative' WHEN duration = 0 THEN '0' WHEN duration < 60 THEN '1-59'
            WHEN duration < 300 THEN '60-299' WHEN duration < 900 THEN '300-899' WHEN duration < 3600 THEN '900-3599'
            ELSE '3600+' END AS bucket,
       count(*) AS calls, CAST(sum(duration) AS BIGINT) AS seconds
FROM decoded WHERE billingType = 'call' AND duration IS NOT NULL GROUP BY 1
