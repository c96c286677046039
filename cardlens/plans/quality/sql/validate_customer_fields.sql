-- uses: cleaned_customer_rows
SELECT ssn, credit_card_no, raw.cust_zip AS cust_zip, cust_phone, cust_email,
       regexp_full_match(credit_card_no, '\d{16}') IS TRUE AS card_ok,
       regexp_full_match(raw.cust_zip, '\d{1,5}') IS TRUE AS zip_ok,
       regexp_full_match(cust_phone, '\(\d{3}\)\d{3}-\d{4}') IS TRUE AS phone_ok,
       regexp_matches(cust_email, '[A-Za-z0-9]@[A-Za-z0-9-]+\.[A-Za-z|]{2}') IS TRUE AS email_ok,
       CASE WHEN NOT card_ok THEN 'card' WHEN NOT zip_ok THEN 'zip'
            WHEN NOT phone_ok THEN 'phone' WHEN NOT email_ok THEN 'email' END AS reason
FROM cleaned_customer_rows
