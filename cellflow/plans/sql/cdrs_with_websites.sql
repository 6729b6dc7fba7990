-- Each CDR with the website rows matching its URI exactly.
SELECT c.*, w.Category FROM decoded c LEFT JOIN websites w ON c.uri = w.uri
