-- uses: ledger
SELECT cust_ssn AS ssn, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger
WHERE cust_ssn IN (SELECT ssn FROM card_customers)
GROUP BY cust_ssn
