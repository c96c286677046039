-- uses: transactions, stream_load_transactions
WITH offers AS (
    SELECT * EXCLUDE (line_id) FROM stream_load_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_id DESC) = 1
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM transactions), 'updated', 'inserted')
              AS merge_action
FROM offers
UNION ALL
SELECT *, 'kept' FROM transactions ANTI JOIN offers USING (transaction_id)
