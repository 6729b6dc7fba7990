-- Keys listed two or more times in a reference list, with the number of distinct whole rows.
SELECT 'towers' AS table_name, towerId AS key_value, count(*) AS row_count,
       count(DISTINCT (towerId, Name, Address, City, Longitude, Latitude)) AS distinct_rows
FROM towers WHERE towerId IS NOT NULL GROUP BY towerId HAVING count(*) >= 2
UNION ALL
SELECT 'subscribers', SubscriberNumber, count(*), count(DISTINCT (SubscriberNumber, Plan, Segment, ActivatedOn))
FROM subscribers WHERE SubscriberNumber IS NOT NULL GROUP BY SubscriberNumber HAVING count(*) >= 2
UNION ALL
SELECT 'websites', uri, count(*), count(DISTINCT (uri, Category))
FROM websites WHERE uri IS NOT NULL GROUP BY uri HAVING count(*) >= 2
UNION ALL
SELECT 'dataspecials', uri, count(*), count(DISTINCT (uri, offer, costpermb))
FROM dataspecials WHERE uri IS NOT NULL GROUP BY uri HAVING count(*) >= 2
