-- uses: transactions_per_type
WITH extent AS (
    SELECT if(min(txn_count) = max(txn_count), 0.5, 0) AS padding,
           min(txn_count) - padding AS lo, max(txn_count) + padding AS hi
    FROM transactions_per_type
), bins AS (
    SELECT bin_no, name, 3 * lo + (hi - lo) * (bin_no - 1) AS low_x3,
           3 * lo + (hi - lo) * bin_no AS high_x3, low_x3 / 3 AS low_edge, high_x3 / 3 AS high_edge
    FROM extent, (VALUES (1, 'Low'), (2, 'Middle'), (3, 'High')) names(bin_no, name)
    WHERE lo IS NOT NULL
)
SELECT bin_no,
       format('{} ({}-{})', name, round_even(low_edge, 0)::BIGINT, round_even(high_edge, 0)::BIGINT)
           AS bin_label,
       low_edge::DOUBLE AS low_edge, high_edge::DOUBLE AS high_edge,
       (SELECT count(*) FROM transactions_per_type
        WHERE 3 * txn_count >= low_x3 AND (3 * txn_count < high_x3 OR bin_no = 3)) AS type_count
FROM bins
