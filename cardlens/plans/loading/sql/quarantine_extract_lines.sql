-- uses: extract_records
SELECT l.*,
       CASE WHEN key_field IS NULL THEN 'unknown_feed'
            WHEN line_text IS NULL OR regexp_full_match(line_text, '[[:space:]]*') THEN 'blank'
            WHEN TRY(json_type(line_text)) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN texts[key_field] IS NULL THEN 'missing_key'
            WHEN wholes[key_field] IS NULL THEN 'bad_key'
       END AS reason
FROM extract_lines l
LEFT JOIN (
    VALUES ('customer', 'SSN'), ('branch', 'BRANCH_CODE'), ('transaction', 'TRANSACTION_ID')
) k(feed, key_field) ON k.feed = l.feed
LEFT JOIN extract_records r ON r.line_id = l.line_id
WHERE reason IS NOT NULL
