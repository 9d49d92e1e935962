-- The first 100 known-network fact rows with the previous amount on its network, change and ratio.
WITH w AS (
    SELECT *, lag(TransactionAmt) OVER (PARTITION BY card4 ORDER BY TransactionDT, TransactionID) AS prev
    FROM facts
    WHERE card4 <> 'unknown'
)
SELECT
    TransactionID, TransactionDT, TransactionAmt, card4, isFraud,
    prev AS prev_transaction_amt,
    TransactionAmt - prev AS amt_delta,
    CAST(CASE WHEN prev <> 0 THEN sign(TransactionAmt) * sign(prev) * ((2 * abs(CAST(TransactionAmt * 10000 AS HUGEINT)) + abs(CAST(prev * 100 AS HUGEINT))) // (2 * abs(CAST(prev * 100 AS HUGEINT)))) / 100.0 END AS DOUBLE) AS amt_ratio_vs_prev
FROM w
ORDER BY TransactionDT, TransactionID
LIMIT 100
