-- uses: loaded_field_values
WITH widths AS (
    SELECT field_name, greatest(max(length(text)), 1) AS width FROM loaded_field_values GROUP BY ALL
), judged AS (
    SELECT DISTINCT edit_id, ssn, field_name,
           lower(regexp_replace(new_value, '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS name,
           CASE WHEN field_name IN ('first_name', 'last_name') THEN upper(name[1]) || name[2:]
                WHEN field_name = 'middle_name' THEN name
                WHEN field_name = 'cust_zip' THEN regexp_replace(new_value, '^0+(\d)', '\1')
                ELSE new_value END AS normalized,
           CASE WHEN NOT EXISTS (SELECT 1 FROM card_customers c WHERE c.ssn = e.ssn)
                    THEN 'unknown_ssn'
                WHEN width IS NULL THEN 'not_editable'
                WHEN new_value IS NULL OR NOT CASE field_name
                    WHEN 'credit_card_no' THEN regexp_full_match(new_value, '\d{16}')
                    WHEN 'cust_zip' THEN regexp_full_match(new_value, '\d{1,5}')
                    WHEN 'cust_phone' THEN regexp_full_match(new_value, '\(\d{3}\)\d{3}-\d{4}')
                    WHEN 'cust_email'
                        THEN regexp_matches(new_value, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z|]{2}')
                    ELSE true END
                    THEN 'bad_value'
                WHEN field_name <> 'cust_zip' AND length(normalized) > width THEN 'too_long'
           END AS reason
    FROM customer_edits e LEFT JOIN widths USING (field_name)
)
SELECT edit_id, ssn, field_name, if(reason IS NULL, normalized, NULL) AS stored_value, reason
FROM judged
