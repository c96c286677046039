-- uses: ledger
SELECT ['none', 'one', 'many'][least(customer_rows, 2) + 1] AS customer_match,
       ['none', 'one', 'many'][least(branch_rows, 2) + 1] AS branch_match,
       txn_date IS NOT NULL AS is_dated, count(*) AS txn_count,
       round(sum(amount), 2)::DOUBLE AS total_value,
       sum(customer_rows)::BIGINT AS customer_pairs, sum(branch_rows)::BIGINT AS branch_pairs
FROM (
    SELECT *, (SELECT count(*) FROM card_customers WHERE ssn = cust_ssn) AS customer_rows,
           (SELECT count(*) FROM bank_branches b WHERE b.branch_code = t.branch_code) AS branch_rows
    FROM ledger t
)
GROUP BY ALL
