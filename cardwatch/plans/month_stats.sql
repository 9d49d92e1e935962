-- Count and fraud rate of the month holding 2018-01-01, over the fact rows.
SELECT
    DATE '2018-01-01' AS target_month,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CASE WHEN count(*) > 0 THEN sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 END AS fraud_rate_pct
FROM facts
WHERE transaction_month = DATE '2018-01-01'
