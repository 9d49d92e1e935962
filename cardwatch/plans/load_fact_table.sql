-- The fact table as written: exactly the fact rows.
SELECT * FROM facts
