SELECT cart_id, line_id, product_id, student_id, discount_id,
       CASE lower(rtrim(discount_scope, ' '))
           WHEN 'percamper' THEN 'Student' WHEN 'perfamily' THEN 'Household'
       END AS entity_type,
       CASE lower(rtrim(discount_scope, ' '))
           WHEN 'percamper' THEN student_id WHEN 'perfamily' THEN household_id ELSE 0
       END AS entity_id
FROM cart_lines
JOIN normalize_carts USING (cart_id)
JOIN discount_products USING (product_id)
JOIN active_discounts USING (discount_id)
WHERE (expires_at < as_of) IS NOT TRUE AND (pay_in_full OR needs_pay_in_full IS NOT TRUE)
