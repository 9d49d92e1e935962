-- Fraud by card network and kind over kept feed messages.
SELECT card4 AS card_network, card6 AS card_type, CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(isFraud) AS BIGINT) AS total_fraud,
       sign(sum(isFraud)) * ((2 * abs(sum(isFraud)) * 10000 + count(*)) // (2 * count(*))) / 100.0 AS fraud_rate_pct,
       CAST(sign(sum(TransactionAmt)) * ((2 * abs(CAST(sum(TransactionAmt) * 100 AS HUGEINT)) + count(TransactionAmt))
           // nullif(2 * count(TransactionAmt), 0)) / 100.0 AS DOUBLE) AS avg_amt,
       CAST(max(TransactionAmt) AS DOUBLE) AS max_amt
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset
GROUP BY 1, 2
