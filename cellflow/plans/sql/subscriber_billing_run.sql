-- One bill per listed subscriber with usage.
WITH cdrs AS (SELECT * FROM @conformed_cdrs@),
numbers AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(n, '[0-9]{9}') THEN '0' || n ELSE n END AS number
    FROM (SELECT regexp_replace(replace(SubscriberNumber, ' ', ''), '^\+999', '0') AS n FROM subscribers)
), rates AS (
    SELECT nfc_normalize(lower(regexp_extract(regexp_replace(uri, '^(?i)https?://', ''), '^[^/?#]*'))) AS site, min(costpermb) AS rate
    FROM dataspecials GROUP BY 1
), bills AS (
    SELECT number, count(*) AS records, coalesce(sum(cost), 0) AS usage_cost,
           coalesce(sum(CASE WHEN billingType = 'data' THEN bytes / 1024.0 * rate END), 0) AS data_charge
    FROM cdrs JOIN numbers ON fromNumber = number LEFT JOIN rates ON uri = site
    GROUP BY number
)
SELECT number AS SubscriberNumber, records, usage_cost, data_charge, usage_cost + data_charge AS total FROM bills
