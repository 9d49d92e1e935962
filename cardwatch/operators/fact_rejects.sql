-- Rows the fact load sets aside, each with the first constraint it breaks (DuckDB).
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
        TransactionID, TransactionDT, ProductCD, card4, card6, P_emaildomain, R_emaildomain, isFraud, amt_text,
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
with_reason AS (
    SELECT *, CASE
        WHEN TransactionDT < TIMESTAMP '2017-12-01' OR TransactionDT >= TIMESTAMP '2018-07-01' THEN 'time_range'
        WHEN infinite OR too_wide OR coalesce(abs(cents) >= 10000000000, false) THEN 'amount_magnitude'
        WHEN length(ProductCD) > 10 OR length(card4) > 20 OR length(card6) > 20
             OR length(P_emaildomain) > 100 OR length(R_emaildomain) > 100 THEN 'text_length'
        WHEN isFraud < -32768 OR isFraud > 32767 THEN 'flag_range'
    END AS row_reason
    FROM checked
),
differing AS (
    SELECT TransactionID, TransactionDT
    FROM (SELECT DISTINCT TransactionID, TransactionDT, cents, infinite, too_wide, ProductCD, card4, card6,
                 P_emaildomain, R_emaildomain, isFraud, row_reason FROM with_reason)
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    w.TransactionID, w.TransactionDT,
    CASE WHEN infinite THEN CASE WHEN amt_text LIKE '-%' THEN -1e308 * 10 ELSE 1e308 * 10 END
         WHEN regexp_full_match(amt_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(amt_text AS DOUBLE)
    END AS TransactionAmt,
    w.ProductCD, w.card4, w.card6, w.P_emaildomain, w.R_emaildomain, w.isFraud,
    coalesce(w.row_reason, CASE WHEN d.TransactionID IS NOT NULL THEN 'duplicate_key' END) AS reason
FROM with_reason w
LEFT JOIN differing d USING (TransactionID, TransactionDT)
WHERE w.row_reason IS NOT NULL OR d.TransactionID IS NOT NULL
