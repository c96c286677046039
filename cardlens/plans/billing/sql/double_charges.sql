-- uses: billable
SELECT cust_cc_no, txn_date, branch_code, transaction_type, transaction_value,
       count(DISTINCT transaction_id) AS charge_count,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       round(min(amount) * (charge_count - 1), 2)::DOUBLE AS excess_value
FROM billable
WHERE transaction_value > 0 AND branch_code IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY cust_cc_no, txn_date, branch_code, transaction_type, transaction_value
HAVING charge_count > 1
