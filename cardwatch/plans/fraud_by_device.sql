-- Fraud volume and rate per device type of identity-enriched fact rows.
WITH ids AS (SELECT TransactionID, count(*) AS n, any_value(DeviceType) AS DeviceType FROM txn_identity GROUP BY 1),
e AS (
    SELECT f.isFraud,
        CASE WHEN ids.n = 1 THEN coalesce(ids.DeviceType, 'unknown') ELSE 'none' END AS device_type
    FROM facts f LEFT JOIN ids USING (TransactionID)
)
SELECT device_type, CAST(count(*) AS BIGINT) AS total_transactions, CAST(sum(isFraud) AS BIGINT) AS total_fraud,
       sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct
FROM e
GROUP BY 1
ORDER BY 1
