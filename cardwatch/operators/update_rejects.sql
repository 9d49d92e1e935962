-- Correction rows failing a fact check, with the first failed check (DuckDB).
WITH t AS (
    SELECT batch_id, TransactionID, make_timestamp((1512086400 + TransactionDT) * 1000000) AS TransactionDT,
        regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') AS s,
        coalesce(ProductCD, 'unknown') AS ProductCD, coalesce(card4, 'unknown') AS card4,
        coalesce(card6, 'unknown') AS card6, coalesce(P_emaildomain, 'unknown') AS P_emaildomain,
        coalesce(R_emaildomain, 'unknown') AS R_emaildomain, isFraud
    FROM txn_updates
),
r AS (
    SELECT batch_id, TransactionID, TransactionDT, CASE
        WHEN TransactionDT < TIMESTAMP '2017-12-01' OR TransactionDT >= TIMESTAMP '2018-07-01' THEN 'time_range'
        WHEN coalesce(regexp_full_match(lower(s), '[+-]?(inf|infinity)'), false)
             OR coalesce(regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         AND (try_cast(s AS DECIMAL(38, 2)) IS NULL OR abs(try_cast(s AS DECIMAL(38, 2))) >= 10000000000), false)
             THEN 'amount_magnitude'
        WHEN length(ProductCD) > 10 OR length(card4) > 20 OR length(card6) > 20
             OR length(P_emaildomain) > 100 OR length(R_emaildomain) > 100 THEN 'text_length'
        WHEN isFraud < -32768 OR isFraud > 32767 THEN 'flag_range'
    END AS reason
    FROM t
)
SELECT * FROM r WHERE reason IS NOT NULL
