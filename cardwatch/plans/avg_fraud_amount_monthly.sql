-- Fraud count and mean fraud amount per month with fraud, over the fact rows.
SELECT
    transaction_month,
    CAST(count(*) AS BIGINT) AS fraud_count,
    CAST(sign(sum(TransactionAmt)) * ((2 * abs(CAST(sum(TransactionAmt) * 100 AS HUGEINT)) + count(TransactionAmt)) // nullif(2 * count(TransactionAmt), 0)) / 100.0 AS DOUBLE) AS avg_fraud_amt
FROM facts
WHERE isFraud = 1
GROUP BY ALL
ORDER BY 1
