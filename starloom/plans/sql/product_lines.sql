-- The codes of the product lines and their names.
SELECT * FROM (VALUES ('M', 'Mountain'), ('R', 'Road'), ('S', 'Other Sales'), ('T', 'Touring'))
    AS known(code, label)
