-- uses: customers, ledger, parse_request_dates
WITH pairs AS (
    SELECT cust_zip, year(txn_date) AS year, month(txn_date) AS month
    FROM customers JOIN ledger ON ssn = cust_ssn
), needs AS (
    SELECT *, CASE WHEN request_kind = 'zip_month' THEN [zip_text, year_text, month_text]
                   WHEN request_kind = 'bill' THEN [card_text, year_text, month_text]
                   WHEN request_kind IN ('history_ssn', 'history_name') THEN [start_text, end_text]
                   WHEN request_kind IN ('account_ssn', 'account_name') THEN []
              END AS needed
    FROM desk_requests
)
SELECT request_id, request_kind,
       CASE WHEN needed IS NULL THEN 'unknown_kind'
            WHEN len([1 FOR text IN needed IF regexp_full_match(text, '\d+') IS NOT TRUE]) > 0
                THEN 'not_digits'
            WHEN request_kind IN ('zip_month', 'bill') AND (
                length(needed[1]) > if(request_kind = 'bill', 16, 5)
                OR length(year_text) <> 4 OR length(month_text) > 2
            ) THEN 'bad_length'
            WHEN d.reason IS NOT NULL THEN d.reason
            WHEN request_kind = 'zip_month' AND NOT (
                EXISTS (SELECT 1 FROM pairs WHERE cust_zip = TRY_CAST(zip_text AS INT))
                AND EXISTS (
                    SELECT 1 FROM pairs
                    WHERE year = TRY_CAST(year_text AS INT) AND month = TRY_CAST(month_text AS INT)
                )
            ) THEN 'not_on_record'
       END AS reason
FROM needs LEFT JOIN parse_request_dates d USING (request_id)
