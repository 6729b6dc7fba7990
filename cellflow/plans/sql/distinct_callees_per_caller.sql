-- Calls and distinct called numbers per caller.
SELECT fromNumber, count(*) AS calls, count(DISTINCT toNumber) AS callees
FROM decoded WHERE billingType = 'call' AND fromNumber IS NOT NULL GROUP BY fromNumber
