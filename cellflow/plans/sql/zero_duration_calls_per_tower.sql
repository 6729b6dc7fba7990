-- Share of zero-second calls per tower.
SELECT towerId, count(*) AS calls, count(*) FILTER (WHERE duration = 0) AS zero_calls,
       count(*) FILTER (WHERE duration = 0) / count(*) AS zero_share
FROM decoded WHERE billingType = 'call' AND duration IS NOT NULL GROUP BY towerId
