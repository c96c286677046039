-- uses: spend_per_customer
SELECT ssn, total_value, row_number() OVER in_order AS place,
       (sum(total_value::DECIMAL(38, 2)) OVER in_order)::DOUBLE AS running_total,
       CASE WHEN 3 * (place - 1) < count(*) OVER () THEN 'HIGH'
            WHEN 3 * (place - 1) < 2 * count(*) OVER () THEN 'MIDDLE'
            ELSE 'LOW' END AS spend_class
FROM (SELECT ssn, coalesce(total_value, 0) AS total_value FROM spend_per_customer)
WINDOW in_order AS (ORDER BY total_value DESC, ssn)
