-- uses: cleaned_loan_rows
SELECT * EXCLUDE (raw) FROM cleaned_loan_rows
