SELECT cart_id, discount_id, entity_type, entity_id, code, sum(pair_count)::BIGINT AS line_count
FROM filter_attributes
JOIN discounts USING (discount_id)
JOIN valid_codes USING (cart_id, discount_id)
WHERE needs_code
GROUP BY cart_id, discount_id, entity_type, entity_id, code, min_count
HAVING sum(pair_count) >= min_count
