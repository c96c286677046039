-- uses: cleaned_branch_rows
SELECT * EXCLUDE (raw) FROM cleaned_branch_rows
