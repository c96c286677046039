-- uses: extract_fields
SELECT line_id, feed,
       map(list(field_name), list(text)) AS texts,
       map(list(field_name), list(whole)) AS wholes,
       map(list(field_name), list(number)) AS numbers
FROM extract_fields
GROUP BY line_id, feed
