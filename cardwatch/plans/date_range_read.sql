-- Fact rows with 2018-02-10 <= TransactionDT < 2018-03-05.
SELECT * FROM facts
WHERE TransactionDT >= TIMESTAMP '2018-02-10 00:00:00' AND TransactionDT < TIMESTAMP '2018-03-05 00:00:00'
