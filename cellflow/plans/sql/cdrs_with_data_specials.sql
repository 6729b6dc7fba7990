-- Each CDR with the data offers matching its URI exactly.
SELECT c.*, d.offer, d.costpermb FROM decoded c LEFT JOIN dataspecials d ON c.uri = d.uri
