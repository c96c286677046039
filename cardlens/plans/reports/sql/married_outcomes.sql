WITH counts AS (
    SELECT sex || ' married applicants ' || outcome || ' rate' AS category, place,
           (SELECT count(*) FROM loan_applications
            WHERE married = 'Yes' AND gender = sex AND application_status = status)
               AS application_count,
           (SELECT count(*) FROM loan_applications) AS base_count
    FROM (
        VALUES (1, 'Male', 'rejection', 'N'), (2, 'Male', 'approving', 'Y'),
               (3, 'Female', 'rejection', 'N'), (4, 'Female', 'approving', 'Y')
    ) categories(place, sex, outcome, status)
)
SELECT *, 100 * application_count / nullif(base_count, 0) AS share_pct,
       format('{:.2f}%',
              (20000 * application_count + base_count) // nullif(2 * base_count, 0) / 100)
           AS share_text
FROM counts
