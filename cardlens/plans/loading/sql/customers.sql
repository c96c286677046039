-- uses: cleaned_customer_rows
SELECT * EXCLUDE (raw) FROM cleaned_customer_rows
