WITH RECURSIVE traits AS (
    SELECT customer_id, 'email ' || email AS trait FROM standardize_customers
    UNION ALL SELECT customer_id, 'name ' || signup_date || lower(name) FROM standardize_customers
), stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY trait) AS b FROM traits WHERE trait IS NOT NULL
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reach (customer_id, smaller) AS (
    SELECT customer_id, customer_id FROM standardize_customers
    UNION
    SELECT b, smaller FROM reach JOIN links ON customer_id = a WHERE smaller < b
)
SELECT customer_id, min(smaller) AS master_id, count(*) OVER (PARTITION BY master_id) AS group_size
FROM reach
GROUP BY customer_id
