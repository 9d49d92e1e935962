-- Keys held by more than one raw row, with the number of distinct full rows.
SELECT
    TransactionID,
    make_timestamp((1512086400 + TransactionDT) * 1000000) AS TransactionDT,
    CAST(count(*) AS BIGINT) AS row_count,
    CAST(count(DISTINCT t) AS BIGINT) AS distinct_rows
FROM txn_raw t
GROUP BY TransactionID, TransactionDT
HAVING count(*) > 1
ORDER BY 1, 2
