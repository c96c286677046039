-- uses: ledger
SELECT transaction_id, cust_ssn, branch_code, transaction_value,
       (cust_ssn IN (SELECT ssn FROM card_customers)) IS TRUE AS customer_known,
       (branch_code IN (SELECT branch_code FROM bank_branches)) IS TRUE AS branch_known
FROM ledger
WHERE (cust_ssn IN (SELECT ssn FROM card_customers)
       AND branch_code IN (SELECT branch_code FROM bank_branches)) IS NOT TRUE
