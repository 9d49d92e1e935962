-- Kept fraud messages above 1000.00.
SELECT TransactionID, TransactionDT, TransactionAmt, card4, msg_offset, ingest_time
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset AND isFraud = 1 AND TransactionAmt > 1000.00
