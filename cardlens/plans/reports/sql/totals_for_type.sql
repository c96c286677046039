-- uses: ledger
WITH totals AS (
    SELECT transaction_type, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value
    FROM ledger
    GROUP BY ALL
)
SELECT c.transaction_type AS chosen_type, t.transaction_type,
       c.transaction_type = t.transaction_type AS is_exact,
       t.txn_count, t.total_value, format('{:,.2f}', t.total_value) AS total_text
FROM totals c JOIN totals t ON contains(t.transaction_type, c.transaction_type)
