-- Per card over distinct cleaned rows: volume, fraud count and rate, finite amount total, networks.
WITH rows AS (SELECT DISTINCT * FROM txn_raw),
c AS (
    SELECT card1, isFraud, coalesce(card4, 'unknown') AS card4, CASE WHEN regexp_full_match(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') LIKE '-%' THEN -1e308 * 10 ELSE 1e308 * 10 END END AS amt
    FROM rows
)
SELECT
    card1,
    CAST(count(*) AS BIGINT) AS transactions,
    CAST(sum(isFraud) AS BIGINT) AS fraud_transactions,
    sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
    coalesce(sum(amt) FILTER (WHERE isfinite(amt)), 0.0) AS total_amt,
    CAST(count(DISTINCT card4) AS BIGINT) AS networks
FROM c
GROUP BY card1
ORDER BY transactions DESC, card1
