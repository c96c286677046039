-- uses: ledger
SELECT branch_code, round(sum(amount), 2)::DOUBLE AS total_value,
       row_number() OVER (ORDER BY total_value DESC NULLS LAST, branch_code)::INT AS place,
       place = 1 AS is_top
FROM ledger
WHERE transaction_type = 'Healthcare'
GROUP BY branch_code
