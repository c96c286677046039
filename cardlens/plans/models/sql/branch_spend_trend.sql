-- uses: ledger
WITH totals AS (
    SELECT branch_code, date_trunc('month', txn_date) AS month,
           round(sum(amount), 2)::DOUBLE AS total
    FROM ledger
    WHERE branch_code IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT month, row_number() OVER (ORDER BY month) AS month_no
    FROM (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM totals
    )
), series AS (
    SELECT branch_code, month, month_no, coalesce(total, 0) AS total
    FROM (SELECT DISTINCT branch_code FROM totals) CROSS JOIN months
    LEFT JOIN totals USING (branch_code, month)
)
SELECT branch_code, count(*)::INT AS month_count, avg(total) AS mean_total,
       if(month_count > 1, regr_slope(total, month_no), NULL) AS monthly_slope,
       strftime(max(month) + INTERVAL 1 MONTH, '%Y%m') AS forecast_month,
       regr_intercept(total, month_no) + monthly_slope * (month_count + 1) AS forecast_total
FROM series
GROUP BY branch_code
