-- uses: customers, ledger
SELECT request_id,
       dense_rank() OVER (PARTITION BY request_id ORDER BY txn_date DESC, transaction_id) AS place,
       timed, cust_zip, transaction_type, transaction_id, transaction_value
FROM desk_requests
JOIN customers c ON cust_zip = TRY_CAST(zip_text AS INT)
JOIN ledger ON cust_ssn = c.ssn
    AND year(txn_date) = TRY_CAST(year_text AS INT)
    AND month(txn_date) = TRY_CAST(month_text AS INT)
WHERE request_kind = 'zip_month' AND regexp_full_match(zip_text, '\d{1,5}')
  AND regexp_full_match(year_text, '\d{4}') AND regexp_full_match(month_text, '\d{1,2}')
