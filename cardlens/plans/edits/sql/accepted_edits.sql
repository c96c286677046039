-- uses: judge_customer_edits
SELECT DISTINCT edit_id, j.ssn, j.field_name, timezone('UTC', edited_at) AS edited_at, stored_value
FROM judge_customer_edits j JOIN customer_edits USING (edit_id)
WHERE reason IS NULL
