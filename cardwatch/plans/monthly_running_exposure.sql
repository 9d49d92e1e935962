-- Cumulative fraud amount and count restarting at every month.
SELECT
    TransactionID, TransactionDT, TransactionAmt, isFraud, transaction_month,
    CAST(sum(CASE WHEN isFraud = 1 THEN TransactionAmt ELSE 0 END) OVER w AS DOUBLE) AS cumulative_fraud_amt,
    CAST(sum(isFraud) OVER w AS BIGINT) AS running_fraud_count
FROM facts
WINDOW w AS (PARTITION BY transaction_month ORDER BY TransactionDT, TransactionID
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY TransactionDT, TransactionID
