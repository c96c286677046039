-- uses: ledger, branch_states
SELECT transaction_id, txn_date, delivered_on, branch_state, transaction_value
FROM ledger JOIN branch_states USING (branch_code)
WHERE branch_state IS NOT NULL AND delivered_on > txn_date + 7
