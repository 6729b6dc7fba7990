-- Hourly facts with the latest version of their subscriber that is not after their day.
SELECT f.* EXCLUDE (n), v.ActivatedOn AS PlanSince, v.Plan, v.Segment
FROM (SELECT *, row_number() OVER () AS n FROM @cold_hourly_backfill@) f
LEFT JOIN subscribers v ON v.SubscriberNumber = f.SubscriberNumber AND v.ActivatedOn <= make_date(f.Year, f.Month, f.Day)
QUALIFY row_number() OVER (PARTITION BY f.n ORDER BY v.ActivatedOn DESC NULLS LAST, v.Plan NULLS LAST, v.Segment NULLS LAST) = 1
