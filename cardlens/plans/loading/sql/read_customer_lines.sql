-- uses: extract_records
SELECT line_id, wholes['SSN'] AS ssn, texts['FIRST_NAME'] AS first_name,
       texts['MIDDLE_NAME'] AS middle_name, texts['LAST_NAME'] AS last_name,
       texts['CREDIT_CARD_NO'] AS credit_card_no, texts['STREET_NAME'] AS street_name,
       texts['APT_NO'] AS apt_no, texts['CUST_CITY'] AS cust_city,
       texts['CUST_STATE'] AS cust_state, texts['CUST_COUNTRY'] AS cust_country,
       texts['CUST_ZIP'] AS cust_zip, texts['CUST_PHONE'] AS cust_phone,
       texts['CUST_EMAIL'] AS cust_email, texts['LAST_UPDATED'] AS last_updated
FROM extract_records
WHERE feed = 'customer' AND wholes['SSN'] IS NOT NULL
