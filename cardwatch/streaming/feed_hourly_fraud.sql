-- Per event-time hour: kept feed messages received within 48 hours of their event.
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(isFraud) AS BIGINT) AS fraud_count,
       CAST(coalesce(sum(TransactionAmt) FILTER (WHERE isFraud = 1), 0) AS DOUBLE) AS fraud_amt
FROM feed_rows
WHERE reason IS NULL AND msg_offset = first_offset AND ingest_time <= event_time + INTERVAL 48 HOUR
GROUP BY 1, 2
ORDER BY 1
