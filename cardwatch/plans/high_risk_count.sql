-- Fraud rows strictly above 1000.00, counted over the fact rows.
SELECT CAST(1000.00 AS DECIMAL(12, 2)) AS amt_threshold, CAST(count(*) AS BIGINT) AS flagged_count
FROM facts
WHERE isFraud = 1 AND TransactionAmt > 1000.00
