-- Every raw application: the cleaned columns, and the row as it came in "raw".
SELECT a.* REPLACE (
           TRY_CAST(regexp_extract(regexp_replace(dependents, '^(\d*)\+', '\1'),
                                   '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS dependents,
           TRY_CAST(regexp_extract(credit_history,
                                   '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
               AS credit_history
       ),
       a AS raw
FROM loan_applications a
