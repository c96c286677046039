-- uses: ledger
SELECT month(txn_date)::INT AS month_no, monthname(txn_date) AS month_name,
       round(sum(amount), 2)::DOUBLE AS total_value,
       row_number() OVER (ORDER BY total_value DESC NULLS LAST, month_no)::INT AS place
FROM ledger
WHERE txn_date IS NOT NULL
GROUP BY month_no, month_name
QUALIFY place <= 3
