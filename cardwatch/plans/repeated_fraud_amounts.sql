-- (month, cent amount) pairs of fraud rows occurring at least five times.
SELECT transaction_month, TransactionAmt, CAST(count(*) AS BIGINT) AS occurrences
FROM facts
WHERE isFraud = 1 AND TransactionAmt IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
ORDER BY 1, 3 DESC, 2
