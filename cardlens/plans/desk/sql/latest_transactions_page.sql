-- uses: ledger
SELECT cust_ssn,
       row_number() OVER (
           PARTITION BY cust_ssn
           ORDER BY timed DESC NULLS LAST, transaction_id, transaction_value, transaction_type
       )::INT AS line_no,
       timed, transaction_id, transaction_type, transaction_value,
       count(*) OVER (PARTITION BY cust_ssn) AS found_rows, found_rows > 1000 AS is_cut
FROM ledger
WHERE cust_ssn IS NOT NULL
QUALIFY line_no <= 1000
