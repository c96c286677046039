-- uses: ledger
SELECT cust_ssn, cust_cc_no,
       CASE WHEN EXISTS (SELECT 1 FROM customer_edits WHERE ssn = cust_ssn
                         AND field_name = 'credit_card_no' AND new_value = cust_cc_no)
                THEN 'replacement'
            WHEN EXISTS (SELECT 1 FROM card_customers c
                         WHERE ssn <> cust_ssn AND c.credit_card_no = cust_cc_no)
                THEN 'other_customer'
            ELSE 'unknown' END AS explanation,
       count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS total_value
FROM ledger
SEMI JOIN card_customers known ON known.ssn = cust_ssn
ANTI JOIN card_customers own ON own.ssn = cust_ssn AND own.credit_card_no = cust_cc_no
WHERE cust_cc_no IS NOT NULL
GROUP BY cust_ssn, cust_cc_no
