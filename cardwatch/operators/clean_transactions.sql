-- Raw transactions cleaned: UTC times, parsed amounts, filled categoricals (DuckDB).
SELECT * REPLACE (
    make_timestamp((1512086400 + TransactionDT) * 1000000) AS TransactionDT,
    CASE WHEN regexp_full_match(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN regexp_full_match(lower(regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g')), '[+-]?(inf|infinity)') THEN CASE WHEN regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') LIKE '-%' THEN -1e308 * 10 ELSE 1e308 * 10 END END AS TransactionAmt,
    coalesce(ProductCD, 'unknown') AS ProductCD,
    coalesce(card4, 'unknown') AS card4,
    coalesce(card6, 'unknown') AS card6,
    coalesce(P_emaildomain, 'unknown') AS P_emaildomain,
    coalesce(R_emaildomain, 'unknown') AS R_emaildomain
)
FROM txn_raw
