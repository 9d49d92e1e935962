-- High-value fraud rows grouped by card network.
WITH p AS (SELECT quantile_cont(CAST(TransactionAmt AS DOUBLE), 0.95) AS p95 FROM facts WHERE isFraud = 1)
SELECT
    card4 AS card_network,
    CAST(count(*) AS BIGINT) AS high_value_count,
    CAST(sum(TransactionAmt) AS DOUBLE) AS total_high_value_amt,
    CAST(max(TransactionAmt) AS DOUBLE) AS max_high_value_amt
FROM facts, p
WHERE isFraud = 1 AND CAST(TransactionAmt AS DOUBLE) > p.p95
GROUP BY 1
ORDER BY 1
