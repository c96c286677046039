-- uses: customers, spend_per_customer
WITH best AS (
    SELECT ssn, first_name || chr(10) || middle_name || chr(10) || last_name AS display_name,
           total_value,
           row_number() OVER (ORDER BY total_value DESC NULLS LAST, ssn, display_name)::INT AS place
    FROM spend_per_customer JOIN customers USING (ssn)
    QUALIFY place <= 10
)
SELECT place, (count(*) OVER () + 1 - place)::INT AS chart_position, ssn, display_name, total_value,
       place = 1 AS is_top
FROM best
