-- uses: ledger, home_states, branch_states
SELECT cust_state, branch_state, cust_state = branch_state AS is_home, count(*) AS txn_count,
       round(sum(amount), 2)::DOUBLE AS total_value,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY cust_state) AS share_pct
FROM ledger
JOIN branch_states USING (branch_code)
JOIN home_states ON ssn = cust_ssn
WHERE cust_state IS NOT NULL AND branch_state IS NOT NULL
GROUP BY cust_state, branch_state
