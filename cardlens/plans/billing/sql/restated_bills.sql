-- uses: billable
SELECT cust_cc_no, month_key, count(*) FILTER (NOT is_late) AS issued_count,
       round(coalesce(sum(amount) FILTER (NOT is_late), 0), 2)::DOUBLE AS issued_total,
       count(*) FILTER (is_late) AS late_count,
       round(coalesce(sum(amount) FILTER (is_late), 0), 2)::DOUBLE AS late_total,
       round(coalesce(sum(amount), 0), 2)::DOUBLE AS final_total,
       max(delivered_on) AS last_delivery
FROM (
    SELECT *, delivered_on > date_trunc('month', txn_date) + INTERVAL '1 month 2 days' AS is_late
    FROM billable
)
GROUP BY cust_cc_no, month_key
HAVING late_count > 0
