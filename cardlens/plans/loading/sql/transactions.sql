-- uses: ledger
SELECT cust_cc_no, timed, cust_ssn, branch_code, transaction_type, transaction_value, transaction_id
FROM ledger
