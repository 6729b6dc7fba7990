-- Every feed message decoded into the twelve CDR fields.
SELECT * FROM decoded
