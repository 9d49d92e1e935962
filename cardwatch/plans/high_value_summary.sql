-- The 95th-percentile threshold of fraud amounts, the count above it and their mean.
WITH p AS (SELECT quantile_cont(CAST(TransactionAmt AS DOUBLE), 0.95) AS p95 FROM facts WHERE isFraud = 1),
above AS (SELECT TransactionAmt FROM facts, p WHERE isFraud = 1 AND CAST(TransactionAmt AS DOUBLE) > p.p95)
SELECT
    (SELECT p95 FROM p) AS p95_fraud_amt,
    CAST(count(*) AS BIGINT) AS high_value_count,
    CAST(sign(sum(TransactionAmt)) * ((2 * abs(CAST(sum(TransactionAmt) * 100 AS HUGEINT)) + count(TransactionAmt)) // nullif(2 * count(TransactionAmt), 0)) / 100.0 AS DOUBLE) AS avg_high_value_amt
FROM above
