-- Transaction ids with two or more identity records, and whether a fact row has the id.
SELECT i.TransactionID, CAST(count(*) AS BIGINT) AS record_count,
       bool_or(i.TransactionID IN (SELECT TransactionID FROM facts)) AS in_fact
FROM txn_identity i
GROUP BY 1
HAVING count(*) > 1
ORDER BY 1
