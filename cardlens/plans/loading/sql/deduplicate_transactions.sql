-- uses: ledger
SELECT cust_cc_no, timed, cust_ssn, branch_code, transaction_type, transaction_value,
       transaction_id, delivered_on, count(*) OVER same_id AS row_count,
       count(DISTINCT (cust_cc_no, timed, cust_ssn, branch_code, transaction_type, amount))
           OVER same_id > 1 AS was_corrected
FROM ledger
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY delivered_on DESC, cust_cc_no, timed, cust_ssn, branch_code, transaction_type,
             transaction_value
) = 1
