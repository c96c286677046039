-- uses: load_loan_responses
SELECT gender, married, self_employed, count(*) AS application_count,
       count(*) FILTER (application_status = 'Y') AS approved_count,
       count(*) FILTER (application_status = 'N') AS rejected_count,
       100 * approved_count / application_count AS approved_pct
FROM load_loan_responses
GROUP BY gender, married, self_employed
