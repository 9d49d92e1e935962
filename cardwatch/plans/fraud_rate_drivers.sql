-- Contribution of every segment to the change of the fraud rate against the previous month with rows.
WITH segments AS (
    SELECT transaction_month AS m, isFraud, unnest([
        {'c': 'ProductCD', 'v': ProductCD}, {'c': 'card4', 'v': card4}, {'c': 'card6', 'v': card6},
        {'c': 'P_emaildomain', 'v': P_emaildomain}, {'c': 'R_emaildomain', 'v': R_emaildomain}
    ]) AS s
    FROM facts
), per_month AS (
    SELECT m, s.c AS c, s.v AS v, count(*) AS n, sum(isFraud) AS fraud FROM segments GROUP BY ALL
), months AS (
    SELECT transaction_month AS m, count(*) AS total, lag(transaction_month) OVER (ORDER BY transaction_month) AS before
    FROM facts GROUP BY 1
), pairs AS (
    SELECT a.m, a.total, a.before, b.total AS total_before FROM months a JOIN months b ON a.before = b.m
), keys AS (
    SELECT DISTINCT p.m, p.total, p.before, p.total_before, s.c, s.v FROM pairs p JOIN per_month s ON s.m IN (p.m, p.before)
)
SELECT
    k.m AS transaction_month,
    k.c AS segment_column,
    k.v AS segment_value,
    coalesce(a.n, 0)::BIGINT AS total_transactions,
    coalesce(a.fraud, 0)::BIGINT AS total_fraud,
    round(coalesce(a.fraud, 0) * 100.0::DOUBLE / k.total - coalesce(b.fraud, 0) * 100.0::DOUBLE / k.total_before, 4) AS contribution_pct
FROM keys k
LEFT JOIN per_month a ON a.m = k.m AND a.c = k.c AND a.v = k.v
LEFT JOIN per_month b ON b.m = k.before AND b.c = k.c AND b.v = k.v
