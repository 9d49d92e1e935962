-- Fact rows kept from the feed: accepted messages, the lowest offset per key.
SELECT TransactionID, TransactionDT, TransactionAmt, ProductCD, card4, card6, P_emaildomain, R_emaildomain,
       isFraud, transaction_month
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset
