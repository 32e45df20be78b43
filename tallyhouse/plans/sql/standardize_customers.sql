WITH trimmed AS (
    SELECT customer_id,
           regexp_replace(trim(name, E' \t\r\n'), '[ \t\r\n]+', ' ', 'g') AS name,
           lower(trim(email, E' \t\r\n')) AS email,
           lower(trim(country, E' \t\r\n')) AS spelling,
           trim(signup_date, ' ') AS signup
    FROM clean_customers
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, nullif(name, '') AS name,
       CASE WHEN regexp_full_match(email, '[^@ \t\r\n]+@[^@ \t\r\n]+') THEN email END AS email,
       country_iso2,
       CASE WHEN regexp_full_match(signup, '\d{4}[-/]\d\d[-/]\d\d') THEN try_strptime(signup, ['%Y-%m-%d', '%Y/%m/%d'])
            WHEN regexp_full_match(signup, '\d\d[-/]\d\d[-/]\d{4}')
                THEN coalesce(try_strptime(signup, ['%m-%d-%Y', '%m/%d/%Y']),
                              try_strptime(signup, ['%d-%m-%Y', '%d/%m/%Y']))
            WHEN regexp_full_match(signup, '\d\d-[A-Z][a-z][a-z]-\d{4}') THEN try_strptime(signup, '%d-%b-%Y')
       END::DATE AS signup_date
FROM trimmed LEFT JOIN country_aliases USING (spelling)
