-- uses: transactions_by_zip_month, monthly_bill
-- uses: account_by_ssn, account_by_name, history_by_ssn, history_by_name
WITH answer_rows AS (
    SELECT * FROM transactions_by_zip_month
    UNION ALL BY NAME SELECT * FROM monthly_bill
    UNION ALL BY NAME SELECT * FROM account_by_ssn
    UNION ALL BY NAME SELECT * FROM account_by_name
    UNION ALL BY NAME SELECT *, cust_ssn AS ssn FROM history_by_ssn
    UNION ALL BY NAME SELECT *, cust_ssn AS ssn FROM history_by_name
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY request_id
        ORDER BY timed DESC NULLS LAST, transaction_id, transaction_value, transaction_type, ssn,
                 first_name, middle_name, last_name, branch_code, cust_cc_no
    ) - 1 AS rows_before
    FROM answer_rows
)
SELECT request_id, request_kind, rows_before // 1000 + 1 AS page_no,
       (rows_before % 1000 + 1)::INT AS line_no,
       timed, transaction_id, transaction_value, transaction_type,
       n.ssn, n.first_name, n.middle_name, n.last_name,
       branch_code, cust_cc_no, cust_zip, month_key, bill_total
FROM numbered n JOIN desk_requests USING (request_id)
