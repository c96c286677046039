-- uses: cleaned_customer_rows, cleaned_branch_rows, ledger, cleaned_loan_rows
WITH cells(table_name, column_name, was_missing, is_null) AS (
    SELECT 'customers', cell.* FROM cleaned_customer_rows, LATERAL (
        VALUES ('cust_zip', raw.cust_zip IS NULL, cust_zip IS NULL),
               ('cust_phone', raw.cust_phone IS NULL, cust_phone IS NULL),
               ('last_updated', raw.last_updated IS NULL, last_updated IS NULL)) cell
    UNION ALL
    SELECT 'branches', cell.* FROM cleaned_branch_rows, LATERAL (
        VALUES ('branch_zip', raw.branch_zip IS NULL, branch_zip IS NULL),
               ('branch_phone', raw.branch_phone IS NULL, branch_phone IS NULL),
               ('last_updated', raw.last_updated IS NULL, last_updated IS NULL)) cell
    UNION ALL
    SELECT 'loans', cell.* FROM cleaned_loan_rows, LATERAL (
        VALUES ('dependents', raw.dependents IS NULL, dependents IS NULL),
               ('credit_history', raw.credit_history IS NULL, credit_history IS NULL)) cell
    UNION ALL
    SELECT 'transactions', 'timed', txn_year IS NULL OR txn_month IS NULL OR txn_day IS NULL,
           timed IS NULL
    FROM ledger
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) FILTER (was_missing) AS missing_count,
       count(*) FILTER (NOT was_missing AND is_null) AS lost_count,
       count(*) FILTER (was_missing AND NOT is_null) AS defaulted_count
FROM cells
GROUP BY ALL
