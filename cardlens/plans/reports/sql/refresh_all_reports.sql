-- uses: transactions_per_type, customers_per_state, top_customers, self_employed_outcomes
-- uses: married_outcomes, top_months, healthcare_by_branch
SELECT 'transactions_per_type' AS report_name, place, transaction_type AS label_text,
       txn_count::DOUBLE AS amount
FROM transactions_per_type
UNION ALL SELECT 'customers_per_state', place, state_label, customer_count FROM customers_per_state
UNION ALL SELECT 'top_customers', place, display_name, total_value FROM top_customers
UNION ALL SELECT 'self_employed_outcomes', place, category, share_pct FROM self_employed_outcomes
UNION ALL SELECT 'married_outcomes', place, category, share_pct FROM married_outcomes
UNION ALL SELECT 'top_months', place, month_name, total_value FROM top_months
UNION ALL
SELECT 'healthcare_by_branch', place, branch_code::VARCHAR, total_value FROM healthcare_by_branch
