-- Feed messages parsed and checked like the fact load, in DuckDB SQL: reason is
-- 'unparseable', a failed fact check, or null; accepted messages know the lowest
-- accepted offset of their key (first_offset) and whether they are that message.
WITH m AS (
    SELECT msg_offset, msg_key,
        timezone('UTC', event_time) AS event_time, timezone('UTC', ingest_time) AS ingest_time,
        CASE WHEN json_valid(payload) THEN payload END AS j
    FROM txn_feed
),
o AS (
    SELECT msg_offset, msg_key, event_time, ingest_time,
        CASE WHEN coalesce(json_type(j) = 'OBJECT', false) THEN j END AS payload,
        coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM m
),
p AS (
    SELECT msg_offset, msg_key, event_time, ingest_time,
        CASE WHEN is_object AND json_type(payload, '$.TransactionID') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(payload, '$.TransactionID') AS BIGINT) END AS TransactionID,
        CASE WHEN is_object AND json_type(payload, '$.TransactionDT') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(payload, '$.TransactionDT') AS BIGINT) END AS dt,
        CASE WHEN is_object AND json_type(payload, '$.isFraud') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(payload, '$.isFraud') AS BIGINT) END AS isFraud,
        CASE WHEN is_object THEN regexp_replace(json_extract_string(payload, '$.TransactionAmt'), '^\s+|\s+$', '', 'g') END AS s,
        coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.ProductCD') END, 'unknown') AS ProductCD,
        coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.card4') END, 'unknown') AS card4,
        coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.card6') END, 'unknown') AS card6,
        coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.P_emaildomain') END, 'unknown') AS P_emaildomain,
        coalesce(CASE WHEN is_object THEN json_extract_string(payload, '$.R_emaildomain') END, 'unknown') AS R_emaildomain
    FROM o
),
c AS (
    SELECT *,
        make_timestamp((1512086400 + dt) * 1000000) AS TransactionDT,
        CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(s AS DECIMAL(38, 2)) END AS cents,
        coalesce(regexp_full_match(lower(s), '[+-]?(inf|infinity)'), false)
            OR coalesce(regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND try_cast(s AS DECIMAL(38, 2)) IS NULL, false) AS bad_amount
    FROM p
),
r AS (
    SELECT *, CASE
        WHEN TransactionID IS NULL OR dt IS NULL OR isFraud IS NULL THEN 'unparseable'
        WHEN TransactionDT < TIMESTAMP '2017-12-01' OR TransactionDT >= TIMESTAMP '2018-07-01' THEN 'time_range'
        WHEN bad_amount OR coalesce(abs(cents) >= 10000000000, false) THEN 'amount_magnitude'
        WHEN length(ProductCD) > 10 OR length(card4) > 20 OR length(card6) > 20
             OR length(P_emaildomain) > 100 OR length(R_emaildomain) > 100 THEN 'text_length'
        WHEN isFraud < -32768 OR isFraud > 32767 THEN 'flag_range'
    END AS reason
    FROM c
)
SELECT
    msg_offset, msg_key, event_time, ingest_time, reason,
    TransactionID, TransactionDT, CAST(cents AS DECIMAL(12, 2)) AS TransactionAmt,
    ProductCD, card4, card6, P_emaildomain, R_emaildomain, CAST(isFraud AS SMALLINT) AS isFraud,
    CAST(date_trunc('month', TransactionDT) AS DATE) AS transaction_month,
    CASE WHEN reason IS NULL THEN min(msg_offset) FILTER (WHERE reason IS NULL)
        OVER (PARTITION BY TransactionID, TransactionDT) END AS first_offset
FROM r
