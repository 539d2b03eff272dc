SELECT *, step_no <= 999 AS within_limit
FROM (
    SELECT cart_id,
           row_number() OVER (
               PARTITION BY cart_id ORDER BY discount_order NULLS FIRST, is_clone, candidate_no
           )::INT AS step_no,
           path_no, is_clone, discount_id, entity_type, entity_id, code
    FROM assign_paths JOIN discounts USING (discount_id)
)
