WITH contents AS (
    SELECT DISTINCT order_id, sku FROM order_items WHERE sku IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS total FROM contents
), twos AS (
    SELECT order_id, a.sku || '+' || b.sku AS sku_set, 2 AS set_size, b.sku AS last
    FROM contents a JOIN contents b USING (order_id) WHERE a.sku < b.sku
    QUALIFY count(*) OVER (PARTITION BY sku_set) * 1000 >= greatest(5000, (SELECT total FROM baskets))
), threes AS (
    SELECT order_id, twos.sku_set || '+' || sku AS longer, 3, sku AS last
    FROM twos JOIN contents USING (order_id) WHERE twos.last < sku
    QUALIFY count(*) OVER (PARTITION BY longer) * 1000 >= greatest(5000, (SELECT total FROM baskets))
), fours AS (
    SELECT order_id, longer || '+' || sku AS longest, 4, sku
    FROM threes JOIN contents USING (order_id) WHERE threes.last < sku
    QUALIFY count(*) OVER (PARTITION BY longest) * 1000 >= greatest(5000, (SELECT total FROM baskets))
)
SELECT sku_set, set_size, count(*) AS basket_count, count(*) / (SELECT total FROM baskets) AS support
FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
GROUP BY sku_set, set_size
