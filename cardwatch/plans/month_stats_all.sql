-- Count and fraud rate for each month of the period, empty months included.
SELECT
    m.target_month,
    CAST(count(f.TransactionID) AS BIGINT) AS total_transactions,
    CASE WHEN count(f.TransactionID) > 0 THEN
        sign(sum(f.isFraud)) * ((2 * abs(sum(f.isFraud)) * 10000 + count(f.TransactionID)) // (2 * count(f.TransactionID))) / 100.0
    END AS fraud_rate_pct
FROM (SELECT CAST(range AS DATE) AS target_month FROM range(DATE '2017-12-01', DATE '2018-07-01', INTERVAL 1 MONTH)) m
LEFT JOIN facts f ON f.transaction_month = m.target_month
GROUP BY 1
ORDER BY 1
