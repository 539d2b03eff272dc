SELECT cart_id, discount_id, entity_type, entity_id, count(*) AS line_count
FROM filter_attributes JOIN discounts USING (discount_id)
WHERE NOT needs_code
GROUP BY cart_id, discount_id, entity_type, entity_id, min_count
HAVING count(*) >= min_count
