-- Usage per subscriber over the rows of the subscriber summary.
SELECT SubscriberNumber, min(EventDate) AS FirstUse, CAST(sum(CallDuration) AS BIGINT) AS CallDuration,
       CAST(sum(SMSCount) AS BIGINT) AS SMSCount, sum(MB) AS MB, sum(URICost) AS URICost,
       count(DISTINCT CalledNumber) AS CalledNumbers, count(DISTINCT URI) AS Websites
FROM @subscriber_summary@
GROUP BY SubscriberNumber
