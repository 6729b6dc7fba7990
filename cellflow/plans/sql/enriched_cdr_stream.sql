-- The wide CDR: tower, subscriber, website and offer rows, each list matched exactly.
SELECT c.*, t.Name, t.Address, t.City, t.Longitude, t.Latitude,
       s.SubscriberNumber, s.Plan, s.Segment, s.ActivatedOn, w.Category, d.offer, d.costpermb
FROM decoded c
LEFT JOIN towers t ON c.towerId = t.towerId
LEFT JOIN subscribers s ON c.fromNumber = s.SubscriberNumber
LEFT JOIN websites w ON c.uri = w.uri
LEFT JOIN dataspecials d ON c.uri = d.uri
