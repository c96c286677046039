-- uses: ledger
SELECT request_id, cust_cc_no, month_key, round(sum(amount), 2)::DOUBLE AS bill_total
FROM desk_requests
JOIN ledger ON cust_cc_no = card_text
    AND year(txn_date) = TRY_CAST(year_text AS INT)
    AND month(txn_date) = TRY_CAST(month_text AS INT)
WHERE request_kind = 'bill' AND regexp_full_match(card_text, '\d{1,16}')
  AND regexp_full_match(year_text, '\d{4}') AND regexp_full_match(month_text, '\d{1,2}')
GROUP BY ALL
