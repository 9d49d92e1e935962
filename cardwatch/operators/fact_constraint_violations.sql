-- Rows breaking each fact constraint, before any row is rejected (DuckDB).
WITH parsed AS (
    SELECT
        TransactionID,
        make_timestamp((1512086400 + TransactionDT) * 1000000) AS TransactionDT,
        regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') AS amt_text,
        coalesce(ProductCD, 'unknown') AS ProductCD,
        coalesce(card4, 'unknown') AS card4,
        coalesce(card6, 'unknown') AS card6,
        coalesce(P_emaildomain, 'unknown') AS P_emaildomain,
        coalesce(R_emaildomain, 'unknown') AS R_emaildomain,
        isFraud
    FROM txn_raw
),
conformed AS (
    SELECT
        TransactionID, TransactionDT, ProductCD, card4, card6, P_emaildomain, R_emaildomain, isFraud,
        CASE WHEN regexp_full_match(amt_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(amt_text AS DECIMAL(38, 2)) END AS cents,
        coalesce(regexp_full_match(amt_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND try_cast(amt_text AS DECIMAL(38, 2)) IS NULL, false) AS too_wide,
        coalesce(regexp_full_match(lower(amt_text), '[+-]?(inf|infinity)'), false) AS infinite
    FROM parsed
),
checked AS (
    SELECT *,
        coalesce(TransactionDT < TIMESTAMP '2017-12-01' OR TransactionDT >= TIMESTAMP '2018-07-01'
        OR infinite OR too_wide OR coalesce(abs(cents) >= 10000000000, false)
        OR length(ProductCD) > 10 OR length(card4) > 20 OR length(card6) > 20
        OR length(P_emaildomain) > 100 OR length(R_emaildomain) > 100
        OR isFraud < -32768 OR isFraud > 32767, false) AS failed
    FROM conformed
),
counts AS (
    SELECT
        count(*) FILTER (WHERE TransactionID IS NULL OR TransactionDT IS NULL OR isFraud IS NULL) AS null_key,
        count(*) FILTER (WHERE TransactionDT < TIMESTAMP '2017-12-01' OR TransactionDT >= TIMESTAMP '2018-07-01') AS time_range,
        count(*) FILTER (WHERE infinite OR too_wide OR coalesce(abs(cents) >= 10000000000, false)) AS amount_magnitude,
        count(*) FILTER (WHERE length(ProductCD) > 10 OR length(card4) > 20 OR length(card6) > 20
                         OR length(P_emaildomain) > 100 OR length(R_emaildomain) > 100) AS text_length,
        count(*) FILTER (WHERE isFraud < -32768 OR isFraud > 32767) AS flag_range,
        count(*) - count(DISTINCT (TransactionID, TransactionDT)) AS duplicate_key
    FROM checked
)
SELECT 'null_key' AS constraint_name, CAST(null_key AS BIGINT) AS violating_rows FROM counts
UNION ALL SELECT 'time_range', CAST(time_range AS BIGINT) FROM counts
UNION ALL SELECT 'amount_magnitude', CAST(amount_magnitude AS BIGINT) FROM counts
UNION ALL SELECT 'text_length', CAST(text_length AS BIGINT) FROM counts
UNION ALL SELECT 'flag_range', CAST(flag_range AS BIGINT) FROM counts
UNION ALL SELECT 'duplicate_key', CAST(duplicate_key AS BIGINT) FROM counts
