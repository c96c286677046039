-- uses: ledger
SELECT transaction_type, month_key,
       row_number() OVER (
           PARTITION BY transaction_type, month_key
           ORDER BY round(sum(amount), 2) DESC NULLS LAST, branch_code
       )::INT AS place,
       branch_code, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger
WHERE txn_date IS NOT NULL AND transaction_type IS NOT NULL AND branch_code IS NOT NULL
GROUP BY transaction_type, month_key, branch_code
QUALIFY place <= 3
