-- Every raw transaction that has a key, with its date in all forms and its value as a decimal.
SELECT *, credit_card_no AS cust_cc_no,
       strftime(txn_date, '%Y%m%d') AS timed,
       strftime(txn_date, '%Y%m') AS month_key,
       transaction_value::VARCHAR::DECIMAL(38, 8) AS amount
FROM (
    SELECT *, CASE WHEN txn_year BETWEEN 1000 AND 9999
                   THEN TRY(make_date(txn_year, txn_month, txn_day)) END AS txn_date
    FROM card_transactions
    WHERE transaction_id IS NOT NULL
)
