-- Fact rows from raw transactions, in DuckDB SQL, as an independent statement of the
-- fact load: times from the 2017-12-01 offset, amount text rounded half away from
-- zero to cents, categoricals filled with 'unknown', rows failing a check left out,
-- identical rows counted once and keys with differing rows dropped.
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
distinct_rows AS (
    SELECT DISTINCT TransactionID, TransactionDT, cents, infinite, too_wide, ProductCD, card4, card6,
        P_emaildomain, R_emaildomain, isFraud, failed
    FROM checked
),
keys AS (
    SELECT TransactionID, TransactionDT
    FROM distinct_rows
    GROUP BY ALL
    HAVING count(*) = 1 AND NOT bool_or(failed)
)
SELECT
    d.TransactionID,
    d.TransactionDT,
    CAST(d.cents AS DECIMAL(12, 2)) AS TransactionAmt,
    d.ProductCD, d.card4, d.card6, d.P_emaildomain, d.R_emaildomain,
    CAST(d.isFraud AS SMALLINT) AS isFraud,
    CAST(date_trunc('month', d.TransactionDT) AS DATE) AS transaction_month
FROM distinct_rows d
JOIN keys USING (TransactionID, TransactionDT)
