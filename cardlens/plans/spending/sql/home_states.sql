SELECT ssn, min(cust_state) AS cust_state FROM card_customers WHERE ssn IS NOT NULL GROUP BY ssn
