-- uses: cleaned_customer_rows, ledger, parse_request_dates
SELECT request_id,
       dense_rank() OVER (PARTITION BY request_id ORDER BY txn_date DESC, transaction_id) AS place,
       timed, cust_ssn, c.first_name, c.middle_name, c.last_name,
       transaction_type, transaction_value, transaction_id
FROM desk_requests r
JOIN parse_request_dates USING (request_id)
JOIN cleaned_customer_rows c ON lower(raw.first_name) = lower(r.first_name)
    AND lower(raw.middle_name) = lower(r.middle_name) AND lower(raw.last_name) = lower(r.last_name)
JOIN ledger ON cust_ssn = c.ssn AND txn_date BETWEEN start_date AND end_date
WHERE request_kind = 'history_name'
