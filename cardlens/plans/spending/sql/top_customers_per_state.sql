-- uses: spend_per_customer, home_states
SELECT cust_state,
       row_number() OVER (PARTITION BY cust_state ORDER BY total_value DESC NULLS LAST, ssn)::INT
           AS place,
       coalesce(state_name, cust_state) AS state_label, ssn, txn_count, total_value
FROM spend_per_customer
JOIN home_states USING (ssn)
LEFT JOIN state_names ON state_code = cust_state
WHERE cust_state IS NOT NULL
QUALIFY place <= 10
