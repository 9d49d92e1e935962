-- Daily fraud trend per UTC day over the fact rows.
SELECT
    CAST(TransactionDT AS DATE) AS transaction_date,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(isFraud) AS BIGINT) AS total_fraud,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
    CAST(sum(CASE WHEN isFraud = 1 THEN TransactionAmt ELSE 0 END) AS DOUBLE) AS total_fraud_amt
FROM facts
GROUP BY ALL
ORDER BY 1
