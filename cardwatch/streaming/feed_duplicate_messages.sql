-- Accepted feed messages whose key was first received at a lower offset.
SELECT msg_offset, first_offset AS first_msg_offset, TransactionID, TransactionDT
FROM feed_rows
WHERE reason IS NULL AND msg_offset > first_offset
