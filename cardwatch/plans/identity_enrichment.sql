-- Fact rows with the identity record of their id when there is exactly one.
WITH ids AS (SELECT TransactionID, count(*) AS n FROM txn_identity GROUP BY 1),
single AS (SELECT i.* FROM txn_identity i JOIN ids USING (TransactionID) WHERE ids.n = 1)
SELECT
    f.TransactionID, f.TransactionDT, f.TransactionAmt, f.ProductCD, f.card4, f.card6, f.P_emaildomain,
    f.R_emaildomain, f.isFraud,
    s.id_01, s.id_02, s.id_05, s.id_06, s.id_11, s.id_12, s.id_13, s.id_15, s.id_19, s.id_20, s.id_28, s.id_29,
    s.id_30, s.id_31, s.id_33, s.id_35, s.id_36, s.id_37, s.id_38, s.DeviceType, s.DeviceInfo,
    CASE WHEN ids.n = 1 THEN 'matched' WHEN ids.n > 1 THEN 'ambiguous' ELSE 'missing' END AS identity_status
FROM facts f
LEFT JOIN ids USING (TransactionID)
LEFT JOIN single s USING (TransactionID)
