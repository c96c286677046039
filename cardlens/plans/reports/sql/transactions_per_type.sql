-- uses: ledger
SELECT transaction_type, count(*) AS txn_count,
       row_number() OVER (ORDER BY count(*) DESC, transaction_type)::INT AS place,
       place = 1 AS is_top
FROM ledger
GROUP BY transaction_type
