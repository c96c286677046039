-- uses: loans
SELECT trait_name, trait_value, count(*) AS application_count,
       count(*) FILTER (application_status = 'Y') AS approved_count,
       count(*) FILTER (application_status = 'N') AS rejected_count,
       100 * approved_count / application_count AS approved_pct,
       100 * rejected_count / application_count AS rejected_pct
FROM (SELECT COLUMNS(* EXCLUDE (application_id))::VARCHAR FROM loans)
UNPIVOT INCLUDE NULLS (trait_value FOR trait_name IN (
    gender, married, dependents, education, self_employed,
    credit_history, property_area, income_band
))
GROUP BY trait_name, trait_value
