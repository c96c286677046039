-- uses: validate_requests, transactions_by_zip_month, monthly_bill
-- uses: account_by_ssn, account_by_name, history_by_ssn, history_by_name
WITH answer_rows AS (
    SELECT request_id FROM transactions_by_zip_month
    UNION ALL SELECT request_id FROM monthly_bill
    UNION ALL SELECT request_id FROM account_by_ssn
    UNION ALL SELECT request_id FROM account_by_name
    UNION ALL SELECT request_id FROM history_by_ssn
    UNION ALL SELECT request_id FROM history_by_name
)
SELECT request_id, request_kind,
       CASE WHEN reason <> 'not_on_record' THEN 'refused'
            WHEN count(a.request_id) = 0 THEN 'no_match'
            ELSE 'answered' END AS outcome,
       count(a.request_id) AS found_rows, least(count(a.request_id), 1000) AS shown_rows
FROM validate_requests LEFT JOIN answer_rows a USING (request_id)
GROUP BY request_id, request_kind, reason
