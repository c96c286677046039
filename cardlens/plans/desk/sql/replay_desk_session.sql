-- uses: validate_requests, parse_request_dates, monthly_bill
-- uses: cleaned_customer_rows, accepted_edits, ledger
WITH asked AS (
    SELECT r.*, start_date, end_date, coalesce(v.reason <> 'not_on_record', false) AS is_refused
    FROM desk_requests r
    JOIN validate_requests v USING (request_id)
    LEFT JOIN parse_request_dates USING (request_id)
), stored AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM cleaned_customer_rows
), ever_had(ssn, field_name, text) AS (
    SELECT ssn, 'ssn', ssn::VARCHAR FROM stored
    UNION SELECT ssn, 'cust_zip', cust_zip::VARCHAR FROM stored
    UNION SELECT ssn, 'last_name', lower(raw.last_name) FROM stored
    UNION SELECT ssn, field_name, lower(stored_value) FROM accepted_edits
), candidates AS (
    SELECT request_id, timezone('UTC', requested_at) AS asked_at, h.ssn
    FROM asked a JOIN ever_had h ON [field_name, text] = CASE
        WHEN request_kind = 'zip_month' THEN ['cust_zip', TRY_CAST(zip_text AS INT)::VARCHAR]
        WHEN request_kind LIKE '%ssn' THEN ['ssn', a.ssn::VARCHAR]
        WHEN request_kind LIKE '%name' THEN ['last_name', lower(last_name)] END
    WHERE NOT is_refused AND text IS NOT NULL
), edited AS (
    SELECT request_id, c.ssn,
           max_by(stored_value, turn) FILTER (field_name = 'first_name') AS new_first,
           max_by(stored_value, turn) FILTER (field_name = 'middle_name') AS new_mid,
           max_by(stored_value, turn) FILTER (field_name = 'last_name') AS new_last,
           max_by(stored_value, turn) FILTER (field_name = 'cust_zip') AS new_zip
    FROM candidates c LEFT JOIN (SELECT *, (edited_at, edit_id) AS turn FROM accepted_edits) e
        ON e.ssn = c.ssn AND edited_at <= asked_at
    GROUP BY ALL
), seen AS (
    SELECT request_id, row_no, ssn, coalesce(new_first, first_name) AS first_name,
           coalesce(new_mid, middle_name) AS middle_name,
           coalesce(new_last, last_name) AS last_name,
           coalesce(new_zip::INT, cust_zip) AS cust_zip,
           lower(coalesce(new_first, raw.first_name)) AS first_key,
           lower(coalesce(new_last, raw.last_name)) AS last_key
    FROM edited JOIN stored USING (ssn)
), found AS (
    SELECT request_id, row_no, s.ssn, s.first_name, s.middle_name, s.last_name, cust_zip,
           count(*) AS found_rows, round(sum(amount), 2)::DOUBLE AS total_value
    FROM asked a JOIN seen s USING (request_id) JOIN ledger ON cust_ssn = s.ssn
    WHERE (request_kind NOT LIKE '%name' OR first_key = lower(a.first_name)
              AND s.middle_name = lower(a.middle_name) AND last_key = lower(a.last_name))
      AND (request_kind NOT LIKE 'history%' OR txn_date BETWEEN start_date AND end_date)
      AND (request_kind <> 'zip_month' OR cust_zip = TRY_CAST(zip_text AS INT)
              AND year(txn_date) = TRY_CAST(year_text AS INT)
              AND month(txn_date) = TRY_CAST(month_text AS INT))
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT request_id, 1 AS found_rows, bill_total AS total_value FROM monthly_bill
)
SELECT request_id, request_kind,
       CASE WHEN is_refused THEN 'refused'
            WHEN found_rows IS NULL THEN 'no_match'
            ELSE 'answered' END AS outcome,
       f.ssn, f.first_name, f.middle_name, f.last_name, cust_zip,
       coalesce(found_rows, 0) AS found_rows, total_value
FROM asked LEFT JOIN found f USING (request_id)
