-- uses: ledger
SELECT 'transaction_type' AS menu_name, transaction_type AS choice
FROM ledger
WHERE transaction_type IS NOT NULL
UNION
SELECT 'branch_state', branch_state
FROM ledger JOIN bank_branches USING (branch_code)
WHERE branch_state IS NOT NULL
