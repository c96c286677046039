-- uses: extract_records
SELECT line_id, texts['CREDIT_CARD_NO'] AS cust_cc_no,
       CASE WHEN wholes['YEAR'] BETWEEN 1000 AND 9999
            THEN strftime(TRY(make_date(wholes['YEAR'], wholes['MONTH'], wholes['DAY'])), '%Y%m%d')
       END AS timed,
       wholes['CUST_SSN'] AS cust_ssn, wholes['BRANCH_CODE'] AS branch_code,
       texts['TRANSACTION_TYPE'] AS transaction_type,
       numbers['TRANSACTION_VALUE'] AS transaction_value,
       wholes['TRANSACTION_ID'] AS transaction_id
FROM extract_records
WHERE feed = 'transaction' AND wholes['TRANSACTION_ID'] IS NOT NULL
