-- Small probes (0 < amount <= 5.00) followed on the same network by a fraud of at least 500.00.
WITH w AS (
    SELECT *,
        lead(TransactionID) OVER n AS next_transaction_id,
        lead(TransactionDT) OVER n AS next_transaction_dt,
        lead(TransactionAmt) OVER n AS next_transaction_amt,
        lead(isFraud) OVER n AS next_is_fraud
    FROM facts
    WHERE card4 <> 'unknown'
    WINDOW n AS (PARTITION BY card4 ORDER BY TransactionDT, TransactionID)
)
SELECT TransactionID, TransactionDT, TransactionAmt, card4, next_transaction_id, next_transaction_dt, next_transaction_amt
FROM w
WHERE TransactionAmt > 0 AND TransactionAmt <= 5.00 AND next_is_fraud = 1 AND next_transaction_amt >= 500.00
ORDER BY TransactionDT, TransactionID
