-- Volume, fraud count and rate, and fraud amount per amount band over the fact rows.
SELECT
    CASE WHEN TransactionAmt IS NULL THEN 'missing'
         WHEN TransactionAmt < 0 THEN 'refund'
         WHEN TransactionAmt < 10 THEN '0-10'
         WHEN TransactionAmt < 100 THEN '10-100'
         WHEN TransactionAmt < 1000 THEN '100-1000'
         ELSE '1000+' END AS amount_band,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(isFraud) AS BIGINT) AS total_fraud,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
    CAST(sum(CASE WHEN isFraud = 1 THEN TransactionAmt ELSE 0 END) AS DOUBLE) AS total_fraud_amt
FROM facts
GROUP BY 1
