-- The responses whose body is a JSON array of objects, with its elements.
SELECT *, TRY(json_extract(body_text, '$[*]')) AS items
FROM loan_responses
WHERE TRY(json_type(body_text)) = 'ARRAY'
  AND len([kind FOR kind IN TRY(json_type(body_text, '$[*]')) IF kind <> 'OBJECT']) = 0
