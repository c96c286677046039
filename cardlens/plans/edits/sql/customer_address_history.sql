-- uses: customers, accepted_edits
WITH loaded AS (
    SELECT ssn, full_street_address, cust_city, cust_state, cust_zip
    FROM customers
    QUALIFY row_number() OVER (
        PARTITION BY ssn
        ORDER BY last_updated DESC NULLS LAST, full_street_address, cust_city, cust_state, cust_zip
    ) = 1
), instants AS (
    SELECT ssn, edited_at AS valid_from FROM accepted_edits UNION SELECT ssn, NULL FROM loaded
), in_force AS (
    SELECT i.ssn, valid_from, field_name, last(stored_value ORDER BY edited_at, edit_id) AS text
    FROM instants i LEFT JOIN accepted_edits e ON e.ssn = i.ssn AND edited_at <= valid_from
    GROUP BY ALL
), states AS (
    SELECT ssn, valid_from, {
               full_street_address: coalesce(
                   max(text) FILTER (field_name = 'full_street_address'), max(full_street_address)),
               cust_city: coalesce(max(text) FILTER (field_name = 'cust_city'), max(cust_city)),
               cust_state: coalesce(max(text) FILTER (field_name = 'cust_state'), max(cust_state)),
               cust_zip: coalesce((max(text) FILTER (field_name = 'cust_zip'))::INT, max(cust_zip))
           } AS address
    FROM in_force JOIN loaded USING (ssn)
    GROUP BY ssn, valid_from
), versions AS (
    SELECT * FROM states
    QUALIFY valid_from IS NULL OR address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY ssn ORDER BY valid_from NULLS FIRST)
)
SELECT ssn, (row_number() OVER in_order)::INT AS version_no, address.*, valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY ssn ORDER BY valid_from NULLS FIRST)
