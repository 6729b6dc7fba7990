-- The summary of the arrival hour with most messages.
SELECT * FROM @cold_hourly_backfill@
WHERE make_timestamp(Year, Month, Day, Hour, 0, 0) = (
    SELECT date_trunc('hour', enqueued_time) FROM decoded GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
