-- How well smoothed approval rates per credit history and income band predict the test rows.
WITH decided AS (
    SELECT *, application_status = 'Y' AS approved, (application_id % 5 = 0) IS TRUE AS is_test
    FROM loan_applications
    WHERE application_status IN ('Y', 'N')
), guessed AS (
    SELECT *, (count(*) FILTER (approved AND NOT is_test) OVER cell + 1)
              / (count(*) FILTER (NOT is_test) OVER cell + 2) AS chance
    FROM decided
    WINDOW cell AS (PARTITION BY credit_history, income_band)
)
SELECT (SELECT count(*) FROM loan_applications) AS all_rows, count(*) AS test_rows,
       avg(-ln(if(approved, chance, 1 - chance))) AS log_loss
FROM guessed
WHERE is_test
