-- uses: billable
SELECT cust_cc_no, month_key, count(*) AS txn_count,
       round(sum(if(amount > 0, amount, 0)), 2)::DOUBLE AS charges,
       round(sum(if(amount < 0, amount, 0)), 2)::DOUBLE AS refunds,
       round(sum(amount), 2)::DOUBLE AS bill_total
FROM billable
GROUP BY ALL
