-- uses: billable
SELECT DISTINCT cust_cc_no, txn_date, count(*) OVER same_day AS day_count,
       round(sum(coalesce(amount, 0)) OVER same_day, 2)::DOUBLE AS day_total,
       count(*) OVER thirty_days AS period_count,
       round(sum(coalesce(amount, 0)) OVER thirty_days, 2)::DOUBLE AS period_total
FROM billable
WINDOW same_day AS (PARTITION BY cust_cc_no, txn_date),
       thirty_days AS (PARTITION BY cust_cc_no ORDER BY txn_date RANGE INTERVAL 29 DAYS PRECEDING)
