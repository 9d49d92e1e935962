-- The top-five fraud rows per month with every fact column.
SELECT TransactionID, TransactionDT, TransactionAmt, ProductCD, card4, card6, P_emaildomain, R_emaildomain, isFraud, rank_in_month
FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY transaction_month ORDER BY TransactionAmt DESC NULLS FIRST) AS INTEGER) AS rank_in_month
    FROM facts
    WHERE isFraud = 1
)
WHERE rank_in_month <= 5
