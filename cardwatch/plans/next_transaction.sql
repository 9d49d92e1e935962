-- The first 100 known-network fact rows with the next amount and label on its network.
SELECT
    TransactionID, TransactionDT, TransactionAmt, card4, isFraud,
    lead(TransactionAmt) OVER w AS next_transaction_amt,
    lead(isFraud) OVER w AS next_is_fraud
FROM facts
WHERE card4 <> 'unknown'
WINDOW w AS (PARTITION BY card4 ORDER BY TransactionDT, TransactionID)
ORDER BY TransactionDT, TransactionID
LIMIT 100
