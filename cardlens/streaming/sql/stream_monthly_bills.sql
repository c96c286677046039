-- uses: billable
SELECT cust_cc_no, month_key, count(*) AS txn_count, round(sum(amount), 2)::DOUBLE AS bill_total,
       max(delivered_on) AS last_delivery
FROM billable
GROUP BY ALL
