-- Every raw branch that has a key: the cleaned columns, and the row as it came in "raw".
SELECT branch_code, branch_name, branch_street, branch_city, branch_state,
       CASE WHEN branch_zip IS NULL THEN 99999 ELSE TRY_CAST(
           regexp_extract(branch_zip, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT
       ) END AS branch_zip,
       CASE WHEN length(digits) = 10
            THEN '(' || digits[1:3] || ')' || digits[4:6] || '-' || digits[7:10]
       END AS branch_phone,
       CASE WHEN regexp_matches(last_updated, ':\d\d[.\d]*(Z|[+-][\d:]+)$')
            THEN timezone('UTC', TRY_CAST(last_updated AS TIMESTAMPTZ))
            ELSE TRY_CAST(last_updated AS TIMESTAMP) END AS last_updated,
       raw
FROM (
    SELECT b.*, b AS raw, regexp_replace(branch_phone, '\D', '', 'g') AS digits
    FROM bank_branches b
    WHERE branch_code IS NOT NULL
)
