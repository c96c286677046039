SELECT category, place, count(*) FILTER (application_status = status) AS application_count,
       count(self_employed) AS base_count,
       100 * application_count / nullif(base_count, 0) AS share_pct,
       format('{:.2f}%',
              (20000 * application_count + base_count) // nullif(2 * base_count, 0) / 100)
           AS share_text
FROM (VALUES ('Approved', 1, 'Y'), ('Not approved', 2, 'N')) categories(category, place, status)
LEFT JOIN loan_applications ON self_employed = 'Yes'
GROUP BY category, place
