-- uses: extract_fields
SELECT feed, field_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(whole) THEN 'bigint'
           WHEN count(number) THEN 'double'
           WHEN count(*) FILTER (json_kind = 'BOOLEAN') THEN 'boolean'
           WHEN count(*) FILTER (json_kind = 'OBJECT') THEN 'struct'
           WHEN count(*) FILTER (json_kind = 'ARRAY') THEN 'array'
           ELSE 'string'
       END AS inferred_type,
       count(text) AS filled_count
FROM extract_fields
GROUP BY feed, field_name
