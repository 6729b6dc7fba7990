-- The decoded feed as written by the streaming decoder: every message once.
SELECT * FROM decoded
