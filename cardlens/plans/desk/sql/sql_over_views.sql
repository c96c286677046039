-- uses: ledger
SELECT txn_date, cust_state, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger JOIN card_customers ON ssn = cust_ssn
WHERE transaction_type = 'Healthcare' AND txn_date BETWEEN DATE '2023-11-15' AND DATE '2024-03-15'
GROUP BY ALL
