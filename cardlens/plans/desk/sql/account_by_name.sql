-- uses: cleaned_customer_rows, ledger
SELECT request_id, c.ssn, c.first_name, c.middle_name, c.last_name, branch_code, cust_cc_no
FROM desk_requests r
JOIN cleaned_customer_rows c ON lower(raw.first_name) = lower(r.first_name)
    AND lower(raw.middle_name) = lower(r.middle_name) AND lower(raw.last_name) = lower(r.last_name)
JOIN ledger ON cust_ssn = c.ssn
WHERE request_kind = 'account_name'
