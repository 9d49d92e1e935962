-- Rows, null amounts after coercion, and negative amounts in the raw transaction file.
WITH t AS (SELECT regexp_replace(CAST(TransactionAmt AS VARCHAR), '^\s+|\s+$', '', 'g') AS s FROM txn_raw),
a AS (
    SELECT CASE
        WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(s AS DOUBLE)
        WHEN regexp_full_match(lower(s), '[+-]?(inf|infinity)') THEN CASE WHEN s LIKE '-%' THEN -1e308 * 10 ELSE 1e308 * 10 END
    END AS amt
    FROM t
)
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE amt IS NULL) AS BIGINT) AS null_amounts,
       CAST(count(*) FILTER (WHERE amt < 0) AS BIGINT) AS negative_amounts
FROM a
