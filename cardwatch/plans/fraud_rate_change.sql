-- Monthly fraud rate against the previous month present (rates rounded first).
WITH m AS (
    SELECT transaction_month,
        sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) AS rate_hundredths
    FROM facts
    GROUP BY 1
)
SELECT
    transaction_month,
    rate_hundredths / 100.0 AS fraud_rate_pct,
    lag(rate_hundredths) OVER (ORDER BY transaction_month) / 100.0 AS prev_fraud_rate_pct,
    (rate_hundredths - lag(rate_hundredths) OVER (ORDER BY transaction_month)) / 100.0 AS rate_change_pct
FROM m
ORDER BY 1
