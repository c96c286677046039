-- uses: ledger
WITH favourites AS (
    SELECT cust_ssn AS ssn, transaction_type AS top_type
    FROM ledger
    WHERE transaction_type IS NOT NULL
    GROUP BY cust_ssn, transaction_type
    QUALIFY row_number() OVER (PARTITION BY cust_ssn ORDER BY count(*) DESC, transaction_type) = 1
)
SELECT ssn, count(transaction_id) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value,
       min(txn_date) AS first_date, max(txn_date) AS last_date,
       count(DISTINCT month_key) AS active_months, count(DISTINCT branch_code) AS branch_count,
       count(DISTINCT cust_cc_no) AS card_count, top_type
FROM (SELECT DISTINCT ssn FROM card_customers WHERE ssn IS NOT NULL)
LEFT JOIN favourites USING (ssn)
LEFT JOIN ledger ON cust_ssn = ssn
GROUP BY ssn, top_type
