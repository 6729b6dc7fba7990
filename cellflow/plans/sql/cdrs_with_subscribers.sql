-- Each CDR with the subscriber rows matching its caller exactly.
SELECT c.*, s.SubscriberNumber, s.Plan, s.Segment, s.ActivatedOn
FROM decoded c LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
