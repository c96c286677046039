WITH misses(check_name, state_text, key_value) AS (
    SELECT 'customer_area_code', cust_state, ssn
    FROM card_customers ANTI JOIN phone_area_codes ON area_region = cust_state
    UNION ALL
    SELECT 'customer_state_name', cust_state, ssn
    FROM card_customers ANTI JOIN state_names ON state_code = cust_state
    UNION ALL
    SELECT 'branch_state_name', branch_state, branch_code
    FROM bank_branches ANTI JOIN state_names ON state_code = branch_state
)
SELECT check_name, state_text, count(*) AS row_count, count(DISTINCT key_value) AS key_count
FROM misses
WHERE key_value IS NOT NULL
GROUP BY ALL
