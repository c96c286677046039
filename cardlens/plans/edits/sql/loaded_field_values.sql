-- uses: customers
-- Every editable field of every loaded customer row, as text.
SELECT ssn, field_name, text
FROM (SELECT ssn, COLUMNS(* EXCLUDE (ssn, last_updated))::VARCHAR FROM customers)
UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (ssn))))
