-- Kept feed messages received more than an hour after their event.
SELECT msg_offset, TransactionID, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset AND epoch_us(ingest_time) - epoch_us(event_time) > 3600000000
