-- Transactions, fraud count and fraud amount per card network over kept feed messages.
SELECT card4 AS card_network, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(coalesce(sum(TransactionAmt) FILTER (WHERE isFraud = 1), 0) AS DOUBLE) AS fraud_amt
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset
GROUP BY 1
