WITH splits AS (
    SELECT request_id, side, TRY_CAST(text[1:4] AS INT) AS year, month_digits,
           TRY_CAST(text[5:4 + month_digits] AS INT) AS month,
           TRY_CAST(text[5 + month_digits:] AS INT) AS day
    FROM desk_requests,
         LATERAL (VALUES ('start', start_text), ('end', end_text)) typed(side, text),
         (VALUES (1), (2)) widths(month_digits)
    WHERE regexp_full_match(text, '[1-9]\d{5,7}') AND length(text) - 4 - month_digits IN (1, 2)
), dates AS (
    SELECT request_id, side, TRY(make_date(year, month, day)) AS date
    FROM splits
    WHERE month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
    QUALIFY row_number() OVER (PARTITION BY request_id, side ORDER BY month_digits DESC) = 1
)
SELECT request_id, max(date) FILTER (side = 'start') AS start_date,
       max(date) FILTER (side = 'end') AS end_date,
       CASE WHEN count(date) < 2 THEN 'bad_date' END AS reason
FROM desk_requests LEFT JOIN dates USING (request_id)
WHERE request_kind IN ('history_ssn', 'history_name')
GROUP BY request_id
