-- Every fact row with the earlier rows of its card in the last hour, day and week.
WITH cards AS (
    SELECT DISTINCT f.TransactionID, f.TransactionDT, r.card1, f.TransactionAmt
    FROM facts f
    JOIN txn_raw r ON r.TransactionID = f.TransactionID
        AND to_timestamp(r.TransactionDT + 1512086400)::TIMESTAMP = f.TransactionDT::TIMESTAMP
)
SELECT
    TransactionID,
    TransactionDT,
    card1,
    count(*) OVER hour AS txns_1h,
    count(*) OVER day AS txns_24h,
    count(*) OVER week AS txns_7d,
    coalesce(sum(TransactionAmt) OVER day, 0) AS amt_24h,
    coalesce(sum(TransactionAmt) OVER week, 0) AS amt_7d,
    date_diff('second', max(TransactionDT) OVER ever, TransactionDT) AS seconds_since_last
FROM cards
WINDOW
    hour AS (PARTITION BY card1 ORDER BY TransactionDT
             RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    day AS (PARTITION BY card1 ORDER BY TransactionDT
            RANGE BETWEEN INTERVAL 86400 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    week AS (PARTITION BY card1 ORDER BY TransactionDT
             RANGE BETWEEN INTERVAL 604800 SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING),
    ever AS (PARTITION BY card1 ORDER BY TransactionDT
             RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
