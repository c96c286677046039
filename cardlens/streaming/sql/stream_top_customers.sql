-- uses: spend_per_customer
SELECT row_number() OVER (ORDER BY total_value DESC NULLS LAST, ssn)::INT AS place, *
FROM spend_per_customer
QUALIFY place <= 10
