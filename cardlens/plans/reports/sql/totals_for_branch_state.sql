-- uses: ledger
SELECT branch_state, state_name, count(*) AS txn_count,
       round(sum(amount), 2)::DOUBLE AS total_value,
       format('{:,.2f}', total_value) AS total_text
FROM ledger
JOIN bank_branches USING (branch_code)
LEFT JOIN state_names ON state_code = branch_state
WHERE branch_state IS NOT NULL
GROUP BY branch_state, state_name
