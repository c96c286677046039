-- uses: ledger
SELECT branch_code, month_key, count(*) AS txn_count, count(DISTINCT cust_ssn) AS customers
FROM ledger
WHERE cust_ssn IS NOT NULL AND branch_code IS NOT NULL AND month_key IS NOT NULL
GROUP BY CUBE (branch_code, month_key)
