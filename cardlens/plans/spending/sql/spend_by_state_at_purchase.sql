-- uses: ledger, home_states
WITH moves AS (
    SELECT ssn, timezone('UTC', edited_at) AS moved_at, arg_max(new_value, edit_id) AS moved_to
    FROM customer_edits
    WHERE field_name = 'cust_state' AND length(new_value) <= (
        SELECT greatest(max(length(cust_state)), 1) FROM card_customers WHERE ssn IS NOT NULL
    )
    GROUP BY ALL
), located AS (
    SELECT coalesce(moved_to, h.cust_state) AS cust_state, h.cust_state AS filed, month_key, amount
    FROM ledger
    JOIN home_states h ON h.ssn = cust_ssn
    ASOF LEFT JOIN moves m ON m.ssn = cust_ssn AND txn_date::TIMESTAMP > moved_at
    WHERE txn_date IS NOT NULL
)
SELECT cust_state, month_key, count(*) AS txn_count,
       count(*) FILTER (cust_state IS DISTINCT FROM filed) AS moved_count,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM located
GROUP BY ALL
