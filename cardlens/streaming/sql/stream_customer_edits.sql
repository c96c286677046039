-- uses: apply_customer_edits
SELECT * EXCLUDE (was_edited) FROM apply_customer_edits
