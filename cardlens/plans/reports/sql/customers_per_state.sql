WITH counts AS (
    SELECT cust_state, count(*) AS customer_count,
           min(count(*)) OVER () AS lo, max(count(*)) OVER () AS hi
    FROM card_customers
    WHERE ssn IS NOT NULL
    GROUP BY cust_state
)
SELECT cust_state, coalesce(state_name, cust_state) AS state_label, customer_count,
       row_number() OVER (ORDER BY customer_count DESC, cust_state)::INT AS place,
       CASE WHEN customer_count < lo + (hi - lo) // 3 THEN 'LOW'
            WHEN customer_count < lo + 2 * (hi - lo) // 3 THEN 'MIDDLE'
            ELSE 'HIGH' END AS count_class
FROM counts LEFT JOIN state_names ON state_code = cust_state
