-- uses: customers, ledger
SELECT request_id, c.ssn, c.first_name, c.middle_name, c.last_name, branch_code, cust_cc_no
FROM desk_requests r
JOIN customers c ON c.ssn = r.ssn
JOIN ledger ON cust_ssn = c.ssn
WHERE request_kind = 'account_ssn'
