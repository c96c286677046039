-- uses: judge_customer_edits
SELECT edit_id, ssn, field_name, reason FROM judge_customer_edits WHERE reason IS NOT NULL
