SELECT cart_id, discount_id, entity_type, entity_id, count(*) AS covered_lines
FROM match_products
GROUP BY ALL
