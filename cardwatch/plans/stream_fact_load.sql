-- The streaming fact load keeps exactly the fact rows when no key has differing rows.
SELECT * FROM facts
