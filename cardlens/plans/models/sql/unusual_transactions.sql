-- uses: ledger
SELECT transaction_id, cust_ssn, transaction_type, transaction_value,
       exp(avg(size) OVER same_type) AS typical_value,
       (size - avg(size) OVER same_type) / stddev_samp(size) OVER same_type AS score
FROM (
    SELECT *, ln(transaction_value) AS size
    FROM ledger
    WHERE transaction_type IS NOT NULL AND transaction_value > 0
)
WINDOW same_type AS (PARTITION BY transaction_type)
QUALIFY count(DISTINCT transaction_value) OVER same_type > 1 AND score > 4
