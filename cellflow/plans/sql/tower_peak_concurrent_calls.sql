-- Most calls in progress at once per tower: one more at each start, one less at each end, ends first.
WITH calls AS (
    SELECT towerId, epoch_us(eventDate) AS s, duration
    FROM (SELECT DISTINCT ON (body) * FROM decoded_feed)
    WHERE billingType = 'call' AND towerId IS NOT NULL AND eventDate IS NOT NULL AND duration > 0
), changes AS (
    SELECT towerId, moment, sum(d) AS d
    FROM (SELECT towerId, s AS moment, 1 AS d FROM calls UNION ALL SELECT towerId, s + duration * 1000000::BIGINT, -1 FROM calls)
    GROUP BY ALL
), levels AS (
    SELECT towerId, moment, sum(d) OVER (PARTITION BY towerId ORDER BY moment) AS level FROM changes
), peaks AS (
    SELECT towerId, max(level) AS level FROM levels GROUP BY towerId
)
SELECT c.towerId, count(*) AS calls, CAST(sum(c.duration) AS BIGINT) AS call_seconds, CAST(any_value(p.level) AS BIGINT) AS peak_calls,
       make_timestamp((SELECT min(moment) FROM levels l WHERE l.towerId = c.towerId AND l.level = any_value(p.level))) AS peak_start
FROM calls c JOIN peaks p USING (towerId)
GROUP BY c.towerId
