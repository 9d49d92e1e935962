-- Fraud volume and rate per purchaser e-mail domain over the fact rows.
SELECT
    P_emaildomain AS purchaser_domain,
    CAST(count(*) AS BIGINT) AS total_transactions,
    CAST(sum(isFraud) AS BIGINT) AS total_fraud,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct
FROM facts
GROUP BY ALL
ORDER BY 1
