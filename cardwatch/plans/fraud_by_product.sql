-- Fraud volume, rate and mean amount per product code over the fact rows.
SELECT
    ProductCD AS product_code,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(isFraud) AS BIGINT) AS total_fraud,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
    CAST(sign(sum(TransactionAmt)) * ((2 * abs(CAST(sum(TransactionAmt) * 100 AS HUGEINT)) + count(TransactionAmt)) // nullif(2 * count(TransactionAmt), 0)) / 100.0 AS DOUBLE) AS avg_amt
FROM facts
GROUP BY ALL
ORDER BY 1
