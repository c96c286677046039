-- uses: customers, branches, transactions, loans
-- One row per value of the four curated tables.
SELECT table_name, column_name, cell.text, cell.kind = 'VARCHAR' AS is_text
FROM (
    SELECT 'customers' AS table_name, * FROM (
        UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM customers)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'branches', * FROM (
        UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM branches)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'transactions', * FROM (
        UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM transactions)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'loans', * FROM (
        UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM loans)
        ON COLUMNS(*) INTO NAME column_name VALUE cell)
)
