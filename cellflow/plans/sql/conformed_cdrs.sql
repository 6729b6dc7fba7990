-- One row per distinct body that holds any field, keys in one spelling.
SELECT upper(trim(towerId, ' ')) AS towerId, eventDate, imei,
       CASE WHEN regexp_full_match(f, '[0-9]{9}') THEN '0' || f ELSE f END AS fromNumber,
       CASE WHEN regexp_full_match(t, '[0-9]{9}') THEN '0' || t ELSE t END AS toNumber,
       lower(trim(billingType, ' ')) AS billingType, duration, bytes, protocol, port,
       nfc_normalize(lower(regexp_extract(regexp_replace(uri, '^(?i)https?://', ''), '^[^/?#]*'))) AS uri, cost
FROM (
    SELECT *, regexp_replace(replace(fromNumber, ' ', ''), '^\+999', '0') AS f, regexp_replace(replace(toNumber, ' ', ''), '^\+999', '0') AS t
    FROM (SELECT DISTINCT ON (body) * FROM decoded_feed)
)
WHERE coalesce(towerId, eventDate::VARCHAR, imei, fromNumber, toNumber, billingType, duration::VARCHAR, bytes::VARCHAR,
               protocol::VARCHAR, port::VARCHAR, uri, cost::VARCHAR) IS NOT NULL
