-- Per UTC arrival hour: records whose event hour is the same, earlier, later or unknown.
SELECT date_trunc('hour', enqueued_time) AS arrival_hour, count(*) AS cdr_count,
       count(*) FILTER (WHERE date_trunc('hour', eventDate) = date_trunc('hour', enqueued_time)) AS same_hour,
       count(*) FILTER (WHERE date_trunc('hour', eventDate) < date_trunc('hour', enqueued_time)) AS earlier_hour,
       count(*) FILTER (WHERE date_trunc('hour', eventDate) > date_trunc('hour', enqueued_time)) AS later_hour,
       count(*) FILTER (WHERE eventDate IS NULL) AS no_event_time
FROM decoded GROUP BY 1
