-- uses: ledger
SELECT * FROM ledger WHERE cust_cc_no IS NOT NULL AND txn_date IS NOT NULL
