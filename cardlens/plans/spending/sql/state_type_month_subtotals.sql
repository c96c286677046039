-- uses: ledger, branch_states
SELECT detail_level, if(detail_level >= 1, b.branch_state, NULL) AS branch_state,
       if(detail_level >= 2, t.transaction_type, NULL) AS transaction_type,
       if(detail_level >= 3, t.month_key, NULL) AS month_key,
       count(*) AS txn_count, count(DISTINCT cust_ssn) AS customer_count,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger t
LEFT JOIN branch_states b USING (branch_code),
(VALUES (0), (1), (2), (3)) levels(detail_level)
GROUP BY ALL
