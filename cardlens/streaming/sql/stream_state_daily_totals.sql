-- uses: ledger, branch_states
SELECT branch_state, txn_date, count(*) FILTER (delivered_on <= txn_date + 7) AS txn_count,
       round(sum(amount) FILTER (delivered_on <= txn_date + 7), 2)::DOUBLE AS total_value,
       count(*) FILTER (delivered_on > txn_date + 7) AS late_count
FROM ledger JOIN branch_states USING (branch_code)
WHERE txn_date IS NOT NULL AND branch_state IS NOT NULL
GROUP BY branch_state, txn_date
