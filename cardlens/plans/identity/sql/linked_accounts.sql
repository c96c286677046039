-- uses: ledger
WITH RECURSIVE details AS (
    SELECT ssn, 'card ' || credit_card_no AS detail
    FROM card_customers WHERE regexp_full_match(credit_card_no, '\d{16}')
    UNION
    SELECT ssn, 'mail ' || lower(cust_email) FROM card_customers WHERE contains(cust_email, '@')
), links AS (
    SELECT DISTINCT a.ssn AS here, b.ssn AS there
    FROM details a JOIN details b ON a.detail = b.detail AND a.ssn <> b.ssn
), reach(ssn, other) AS (
    SELECT ssn, ssn FROM card_customers WHERE ssn IS NOT NULL
    UNION
    SELECT ssn, there FROM reach JOIN links ON here = other
), spent AS (
    SELECT cust_ssn, sum(amount) AS amount FROM ledger GROUP BY cust_ssn
)
SELECT ssn, min(other) AS group_id, count(*) AS group_size,
       round(coalesce(sum(amount), 0), 2)::DOUBLE AS group_total
FROM reach LEFT JOIN spent ON cust_ssn = other
GROUP BY ssn
