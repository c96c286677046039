-- The top-level fields of every line that is a JSON object; of a repeated field, the last.
SELECT line_id, feed, f.key AS field_name, f.value ->> '$' AS text,
       CASE WHEN f.type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(f.value AS BIGINT) END AS whole,
       CASE WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN f.value::DOUBLE END AS number,
       f.type AS json_kind
FROM extract_lines, json_each(CASE WHEN TRY(json_type(line_text)) = 'OBJECT' THEN line_text END) f
QUALIFY row_number() OVER (PARTITION BY line_id, f.key ORDER BY f.id DESC) = 1
