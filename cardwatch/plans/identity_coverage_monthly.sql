-- Per month: rows, rows with exactly one identity record, fraud rates with and without one.
WITH ids AS (SELECT TransactionID, count(*) AS n FROM txn_identity GROUP BY 1),
e AS (SELECT f.transaction_month, f.isFraud, coalesce(ids.n = 1, false) AS matched FROM facts f LEFT JOIN ids USING (TransactionID))
SELECT
    transaction_month,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS with_identity,
    CASE WHEN count(*) FILTER (WHERE matched) > 0 THEN
        ((2 * sum(isFraud) FILTER (WHERE matched) * 10000 + count(*) FILTER (WHERE matched))
            // (2 * count(*) FILTER (WHERE matched))) / 100.0 END AS fraud_rate_with_identity_pct,
    CASE WHEN count(*) FILTER (WHERE NOT matched) > 0 THEN
        ((2 * sum(isFraud) FILTER (WHERE NOT matched) * 10000 + count(*) FILTER (WHERE NOT matched))
            // (2 * count(*) FILTER (WHERE NOT matched))) / 100.0 END AS fraud_rate_without_identity_pct
FROM e
GROUP BY 1
ORDER BY 1
