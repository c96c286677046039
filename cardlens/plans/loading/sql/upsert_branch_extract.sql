-- uses: branches, extract_records
WITH offers AS (
    SELECT wholes['BRANCH_CODE'] AS branch_code, texts['BRANCH_NAME'] AS branch_name,
           texts['BRANCH_STREET'] AS branch_street, texts['BRANCH_CITY'] AS branch_city,
           texts['BRANCH_STATE'] AS branch_state,
           TRY_CAST(regexp_extract(coalesce(texts['BRANCH_ZIP'], '99999'),
                                   '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS branch_zip,
           CASE WHEN length(digits) = 10
                THEN '(' || digits[1:3] || ')' || digits[4:6] || '-' || digits[7:10]
           END AS branch_phone,
           CASE WHEN regexp_matches(texts['LAST_UPDATED'], ':\d\d[.\d]*(Z|[+-][\d:]+)$')
                THEN timezone('UTC', TRY_CAST(texts['LAST_UPDATED'] AS TIMESTAMPTZ))
                ELSE TRY_CAST(texts['LAST_UPDATED'] AS TIMESTAMP) END AS last_updated
    FROM (
        SELECT *, regexp_replace(texts['BRANCH_PHONE'], '\D', '', 'g') AS digits
        FROM extract_records
    )
    WHERE feed = 'branch' AND wholes['BRANCH_CODE'] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY branch_code ORDER BY last_updated DESC NULLS LAST, line_id DESC
    ) = 1
), taken AS (
    SELECT *, if(branch_code IN (SELECT branch_code FROM branches), 'updated', 'inserted')
                  AS merge_action
    FROM offers o
    WHERE NOT EXISTS (
        SELECT 1 FROM branches b
        WHERE b.branch_code = o.branch_code
          AND (o.last_updated IS NULL OR b.last_updated >= o.last_updated)
    )
)
SELECT * FROM taken
UNION ALL
SELECT *, 'kept' FROM branches ANTI JOIN taken USING (branch_code)
