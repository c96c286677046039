-- uses: loaded_field_values, accepted_edits
SELECT edit_id, ssn, field_name, edited_at,
       coalesce(lag(stored_value) OVER in_order, loaded) AS old_value, stored_value,
       old_value IS DISTINCT FROM stored_value AS is_change,
       lead(edit_id) OVER in_order IS NULL AS is_current
FROM accepted_edits
JOIN (SELECT ssn, field_name, min(text) AS loaded FROM loaded_field_values GROUP BY ALL)
    USING (ssn, field_name)
WINDOW in_order AS (PARTITION BY ssn, field_name ORDER BY edited_at, edit_id)
