-- uses: customers, branches, transactions, quarantine_extract_lines
-- uses: upsert_customer_extract, upsert_branch_extract, merge_transaction_extract
WITH feeds(table_name, feed, rows_before) AS (
    SELECT 'customers', 'customer', count(*) FROM customers
    UNION ALL SELECT 'branches', 'branch', count(*) FROM branches
    UNION ALL SELECT 'transactions', 'transaction', count(*) FROM transactions
), merged(table_name, row_key, merge_action, cells, is_orphan, amount) AS (
    SELECT 'customers', ssn, merge_action, to_json(c), NULL, NULL FROM upsert_customer_extract c
    UNION ALL
    SELECT 'branches', branch_code, merge_action, to_json(b), NULL, NULL
    FROM upsert_branch_extract b
    UNION ALL
    SELECT 'transactions', transaction_id, merge_action, to_json(t),
           (cust_ssn IN (SELECT ssn FROM upsert_customer_extract)
               AND branch_code IN (SELECT branch_code FROM upsert_branch_extract)) IS NOT TRUE,
           transaction_value::VARCHAR::DECIMAL(38, 8)
    FROM merge_transaction_extract t
)
SELECT table_name, rows_before,
       (SELECT count(*) FROM extract_lines l WHERE l.feed = f.feed) AS lines_read,
       (SELECT count(*) FROM quarantine_extract_lines l WHERE l.feed = f.feed) AS lines_quarantined,
       count(*) FILTER (merge_action = 'inserted') AS lines_inserted,
       count(*) FILTER (merge_action = 'updated') AS lines_updated,
       (SELECT count(*) FROM extract_lines l ANTI JOIN quarantine_extract_lines USING (line_id)
        WHERE l.feed = f.feed) - count(*) FILTER (merge_action <> 'kept') AS lines_ignored,
       count(row_key) AS rows_published, count(DISTINCT row_key) AS distinct_keys,
       coalesce(sum(len([1 FOR kind IN json_type(cells, '$.*') IF kind = 'NULL'])), 0)::BIGINT
           AS null_cells,
       if(table_name = 'transactions', count(*) FILTER (is_orphan), NULL) AS orphan_rows,
       round(sum(amount), 2)::DOUBLE AS total_value
FROM feeds f LEFT JOIN merged USING (table_name)
GROUP BY table_name, f.feed, rows_before
