-- uses: customers, accepted_edits
WITH winners AS (
    SELECT e.*, last_updated AS loaded_at
    FROM customers c
    JOIN accepted_edits e ON e.ssn = c.ssn AND (last_updated IS NULL OR edited_at > last_updated)
    QUALIFY row_number() OVER (
        PARTITION BY e.ssn, last_updated, field_name ORDER BY edited_at DESC, edit_id DESC
    ) = 1
), edited AS (
    SELECT ssn AS edited_ssn, loaded_at, map(list(field_name), list(stored_value)) AS edit,
           max(edited_at) AS edited_at
    FROM winners
    GROUP BY ssn, loaded_at
)
SELECT ssn,
       coalesce(edit['first_name'], first_name) AS first_name,
       coalesce(edit['middle_name'], middle_name) AS middle_name,
       coalesce(edit['last_name'], last_name) AS last_name,
       coalesce(edit['credit_card_no'], credit_card_no) AS credit_card_no,
       coalesce(edit['full_street_address'], full_street_address) AS full_street_address,
       coalesce(edit['cust_city'], cust_city) AS cust_city,
       coalesce(edit['cust_state'], cust_state) AS cust_state,
       coalesce(edit['cust_country'], cust_country) AS cust_country,
       coalesce(edit['cust_zip']::INT, cust_zip) AS cust_zip,
       coalesce(edit['cust_phone'], cust_phone) AS cust_phone,
       coalesce(edit['cust_email'], cust_email) AS cust_email,
       coalesce(edited_at, last_updated) AS last_updated,
       coalesce(cardinality(edit), 0)::INT AS fields_kept
FROM customers LEFT JOIN edited ON edited_ssn = ssn AND loaded_at IS NOT DISTINCT FROM last_updated
