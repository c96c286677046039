-- uses: billable
SELECT cust_cc_no, month_key, row_number() OVER so_far AS line_no, txn_date, transaction_id,
       transaction_type, branch_code,
       (SELECT min(branch_city) FROM bank_branches b WHERE b.branch_code = t.branch_code)
           AS branch_city,
       transaction_value, round(sum(coalesce(amount, 0)) OVER so_far, 2)::DOUBLE AS running_total
FROM billable t
WINDOW so_far AS (
    PARTITION BY cust_cc_no, month_key
    ORDER BY txn_date, transaction_id, transaction_value, transaction_type, branch_code
    ROWS UNBOUNDED PRECEDING
)
