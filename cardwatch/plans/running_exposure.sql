-- Cumulative fraud amount and count, first 100 fact rows in time order.
SELECT
    TransactionID, TransactionDT, TransactionAmt, isFraud,
    CAST(sum(CASE WHEN isFraud = 1 THEN TransactionAmt ELSE 0 END) OVER w AS DOUBLE) AS cumulative_fraud_amt,
    CAST(sum(isFraud) OVER w AS BIGINT) AS running_fraud_count
FROM facts
WINDOW w AS (ORDER BY TransactionDT, TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY TransactionDT, TransactionID
LIMIT 100
