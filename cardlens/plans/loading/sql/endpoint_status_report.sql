-- uses: loan_documents
SELECT r.url, count(*) AS attempt_count,
       last(r.http_status ORDER BY r.fetched_at, response_id) AS last_status,
       timezone('UTC', max(r.fetched_at)) AS last_fetched_at,
       count(*) FILTER (r.http_status IS NULL OR r.http_status NOT BETWEEN 200 AND 299)
           AS failed_count,
       count(items) AS usable_count,
       last(len(items)::INT ORDER BY r.fetched_at, response_id) FILTER (items IS NOT NULL)
           AS application_count
FROM loan_responses r LEFT JOIN loan_documents USING (response_id)
GROUP BY r.url
