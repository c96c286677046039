-- uses: ledger
SELECT transaction_type, list_sort(list(transaction_value)) AS sorted_values
FROM ledger
WHERE transaction_value IS NOT NULL
GROUP BY transaction_type
