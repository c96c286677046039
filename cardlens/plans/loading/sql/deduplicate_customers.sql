-- uses: customers
SELECT *, count(*) OVER (PARTITION BY ssn) AS row_count
FROM customers
QUALIFY row_number() OVER (
    PARTITION BY ssn
    ORDER BY last_updated DESC NULLS LAST, first_name, middle_name, last_name, credit_card_no,
             full_street_address, cust_city, cust_state, cust_country, cust_zip, cust_phone,
             cust_email
) = 1
