-- Fraud rows ranked by amount (nulls first, ties shared) within their month, ranks up to 5.
SELECT TransactionID, TransactionDT, TransactionAmt, card4, transaction_month, rank_in_month
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY transaction_month ORDER BY TransactionAmt DESC NULLS FIRST) AS INTEGER) AS rank_in_month
    FROM facts
    WHERE isFraud = 1
)
WHERE rank_in_month <= 5
ORDER BY transaction_month, rank_in_month, TransactionDT, TransactionID
