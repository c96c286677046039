-- uses: ledger
SELECT cust_cc_no, count(*) AS txn_count FROM ledger WHERE cust_cc_no IS NOT NULL GROUP BY ALL
