-- uses: customers, ledger
SELECT cust_zip, month_key, count(*) AS txn_count, count(DISTINCT cust_ssn) AS customer_count,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger
JOIN (SELECT ssn, min(cust_zip) AS cust_zip FROM customers GROUP BY ssn) ON ssn = cust_ssn
WHERE txn_date IS NOT NULL AND cust_zip IS NOT NULL
GROUP BY ALL
