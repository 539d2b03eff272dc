SELECT cart_id, discount_id, entity_type, entity_id, code, student_count,
       CASE
           WHEN (entity_type = 'Household' AND code != '' AND fixed_amount != 0) IS NOT TRUE
               THEN fixed_amount
           WHEN student_count = 0 THEN 0
           ELSE sign(fixed_amount) * 0.01
               * ((abs(fixed_amount * 200::HUGEINT)::BIGINT + student_count)
                  // (2 * student_count))
       END::DECIMAL(18, 2) AS fixed_amount
FROM derive_terms
JOIN (SELECT cart_id, count(DISTINCT student_id) AS student_count FROM cart_lines GROUP BY cart_id)
    USING (cart_id)
