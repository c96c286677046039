-- uses: customers, read_customer_lines
WITH incoming AS (
    SELECT ssn,
           array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(first_name), ' ')], ' ')
               AS first_name,
           lower(middle_name) AS middle_name,
           array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(last_name), ' ')], ' ')
               AS last_name,
           credit_card_no, concat_ws(',', apt_no, street_name) AS full_street_address,
           cust_city, cust_state, cust_country,
           TRY_CAST(regexp_extract(cust_zip, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
               AS cust_zip,
           CASE WHEN length(digits) = 10
                THEN '(' || digits[1:3] || ')' || digits[4:6] || '-' || digits[7:10]
           END AS cust_phone,
           cust_email,
           CASE WHEN regexp_matches(last_updated, ':\d\d[.\d]*(Z|[+-][\d:]+)$')
                THEN timezone('UTC', TRY_CAST(last_updated AS TIMESTAMPTZ))
                ELSE TRY_CAST(last_updated AS TIMESTAMP) END AS last_updated,
           line_id
    FROM (
        SELECT *, (SELECT max(area_code) FROM phone_area_codes WHERE area_region = cust_state)
                      || regexp_replace(cust_phone, '\D', '', 'g') AS digits
        FROM read_customer_lines
    )
), offers AS (
    SELECT * EXCLUDE (line_id) FROM incoming
    QUALIFY row_number() OVER (
        PARTITION BY ssn ORDER BY last_updated DESC NULLS LAST, line_id DESC
    ) = 1
), taken AS (
    SELECT *, if(ssn IN (SELECT ssn FROM customers), 'updated', 'inserted') AS merge_action
    FROM offers o
    WHERE NOT EXISTS (
        SELECT 1 FROM customers c
        WHERE c.ssn = o.ssn AND (o.last_updated IS NULL OR c.last_updated >= o.last_updated)
    )
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM customers ANTI JOIN taken USING (ssn)
