-- Each CDR with the tower rows matching its tower code exactly.
SELECT c.*, t.Name, t.Address, t.City, t.Longitude, t.Latitude
FROM decoded c LEFT JOIN towers t ON c.towerId = t.towerId
