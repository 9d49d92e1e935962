-- Real nulls per categorical column of the raw transaction file.
SELECT 'ProductCD' AS column_name, CAST(count(*) - count(ProductCD) AS BIGINT) AS null_count FROM txn_raw
UNION ALL SELECT 'card4', CAST(count(*) - count(card4) AS BIGINT) FROM txn_raw
UNION ALL SELECT 'card6', CAST(count(*) - count(card6) AS BIGINT) FROM txn_raw
UNION ALL SELECT 'P_emaildomain', CAST(count(*) - count(P_emaildomain) AS BIGINT) FROM txn_raw
UNION ALL SELECT 'R_emaildomain', CAST(count(*) - count(R_emaildomain) AS BIGINT) FROM txn_raw
