WITH items AS (
    SELECT DISTINCT cart_id, product_id FROM cart_lines WHERE product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT cart_id) AS total, greatest(10, total / 500) AS needed FROM items
), ones AS (
    SELECT * FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM baskets)
), twos AS (
    SELECT cart_id, [a.product_id, b.product_id] AS ids
    FROM ones a JOIN ones b USING (cart_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM baskets)
), threes AS (
    SELECT cart_id, twos.ids || [product_id] AS grown
    FROM twos JOIN ones USING (cart_id)
    WHERE twos.ids[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT needed FROM baskets)
), fours AS (
    SELECT cart_id, grown || [product_id] AS ids
    FROM threes JOIN ones USING (cart_id)
    WHERE grown[-1] < product_id
    QUALIFY count(*) OVER (PARTITION BY ids) >= (SELECT needed FROM baskets)
), coverage AS (
    SELECT list(product_id) AS covered
    FROM discount_products
    WHERE discount_id IS NOT NULL
    GROUP BY discount_id
)
SELECT array_to_string(ids, ',') AS bundle, len(ids)::INT AS bundle_size, cart_count,
       cart_count / (SELECT total FROM baskets) AS support,
       (SELECT count(*) FROM coverage WHERE list_has_all(covered, ids)) AS covering_discounts
FROM (
    SELECT ids, count(*) AS cart_count
    FROM (SELECT * FROM twos UNION ALL SELECT * FROM threes UNION ALL SELECT * FROM fours)
    GROUP BY ids
)
