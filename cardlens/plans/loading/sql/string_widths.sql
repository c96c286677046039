-- uses: curated_cells
SELECT table_name, column_name, max(length(text))::INT AS longest,
       greatest(longest, 1) AS fitted_width
FROM curated_cells
WHERE is_text
GROUP BY table_name, column_name
