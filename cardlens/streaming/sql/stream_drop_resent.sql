-- uses: transactions
SELECT DISTINCT * FROM transactions
