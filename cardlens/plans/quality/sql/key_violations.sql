WITH sources(table_name, key_value, content) AS (
    SELECT 'customers', ssn, to_json(c) FROM card_customers c
    UNION ALL SELECT 'branches', branch_code, to_json(b) FROM bank_branches b
    UNION ALL SELECT 'loans', application_id, to_json(a) FROM loan_applications a
    UNION ALL
    SELECT 'transactions', transaction_id, to_json(t)
    FROM (SELECT * EXCLUDE (delivered_on) FROM card_transactions) t
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate') AS violation,
       count(*) AS row_count, count(DISTINCT content) AS version_count
FROM sources
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
