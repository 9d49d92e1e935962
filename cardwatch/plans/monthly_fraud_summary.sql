-- Monthly fraud summary over the fact rows (view `facts`). Rates and means are
-- rounded half away from zero with integer arithmetic, so no binary rounding creeps in.
SELECT
    transaction_month,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(isFraud) AS BIGINT) AS total_fraud,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
    CAST(sign(sum(TransactionAmt)) * ((2 * abs(CAST(sum(TransactionAmt) * 100 AS HUGEINT)) + count(TransactionAmt))
        // nullif(2 * count(TransactionAmt), 0)) / 100.0 AS DOUBLE) AS avg_transaction_amt,
    CAST(sum(CASE WHEN isFraud = 1 THEN TransactionAmt ELSE 0 END) AS DOUBLE) AS total_fraud_amt
FROM facts
GROUP BY transaction_month
ORDER BY transaction_month
