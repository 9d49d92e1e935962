-- The 20 largest amount ratios between consecutive fraud rows of a card network.
WITH w AS (
    SELECT *, lag(TransactionAmt) OVER (PARTITION BY card4 ORDER BY TransactionDT, TransactionID) AS prev_amt
    FROM facts
    WHERE isFraud = 1
)
SELECT TransactionID, TransactionAmt, prev_amt, spike_ratio
FROM (SELECT *, CAST(CASE WHEN prev_amt <> 0 THEN sign(TransactionAmt) * sign(prev_amt) * ((2 * abs(CAST(TransactionAmt * 10000 AS HUGEINT)) + abs(CAST(prev_amt * 100 AS HUGEINT))) // (2 * abs(CAST(prev_amt * 100 AS HUGEINT)))) / 100.0 END AS DOUBLE) AS spike_ratio FROM w)
ORDER BY spike_ratio DESC NULLS LAST, TransactionDT, TransactionID
LIMIT 20
