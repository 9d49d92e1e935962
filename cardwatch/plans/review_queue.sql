-- Fraud rows strictly above 1000.00 with the nine fact columns.
SELECT TransactionID, TransactionDT, TransactionAmt, ProductCD, card4, card6, P_emaildomain, R_emaildomain, isFraud
FROM facts
WHERE isFraud = 1 AND TransactionAmt > 1000.00
ORDER BY TransactionAmt DESC, TransactionDT, TransactionID
