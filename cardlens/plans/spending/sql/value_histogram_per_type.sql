-- uses: ledger
WITH valued AS (
    SELECT transaction_type, (round(amount, 2) * 100)::HUGEINT AS cents,
           min(cents) OVER same_type AS least_cents, max(cents) OVER same_type AS most_cents
    FROM ledger
    WHERE amount IS NOT NULL
    WINDOW same_type AS (PARTITION BY transaction_type)
), placed AS (
    SELECT transaction_type, if(least_cents = most_cents, 50, 0) AS padding,
           least_cents - padding AS lo, most_cents + padding AS hi,
           least((cents - lo) * 20 // (hi - lo) + 1, 20) AS own_bin
    FROM valued
)
SELECT transaction_type, bin::INT AS bin_no, (20 * lo + (hi - lo) * (bin - 1)) / 2000 AS low_edge,
       (20 * lo + (hi - lo) * bin) / 2000 AS high_edge, count(*) FILTER (own_bin = bin) AS txn_count
FROM placed, range(1, 21) bins(bin)
GROUP BY transaction_type, bin, lo, hi
