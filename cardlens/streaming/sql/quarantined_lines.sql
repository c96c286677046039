-- uses: quarantine_extract_lines
SELECT * FROM quarantine_extract_lines WHERE feed = 'transaction'
