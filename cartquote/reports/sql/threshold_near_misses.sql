WITH short AS (
    SELECT cart_id, discount_id, entity_id, entity_type, count(*) AS line_count
    FROM filter_attributes JOIN discounts USING (discount_id)
    WHERE entity_id IS NOT NULL AND NOT needs_code
    GROUP BY cart_id, discount_id, entity_id, entity_type, min_count
    HAVING count(*) + 1 = min_count
), cheapest AS (
    SELECT discount_id, product_id AS suggested_product_id, price AS suggested_price
    FROM discount_products JOIN products USING (product_id)
    WHERE price > 0
    QUALIFY row_number() OVER (PARTITION BY discount_id ORDER BY price, product_id) = 1
)
SELECT * FROM short LEFT JOIN cheapest USING (discount_id)
