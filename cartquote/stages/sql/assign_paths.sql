WITH numbered AS (
    SELECT cart_id, discount_id, entity_type, entity_id, code, is_stackable,
           row_number() OVER (
               PARTITION BY cart_id ORDER BY code != '', discount_id, entity_id NULLS FIRST, code
           )::INT AS candidate_no
    FROM prune_kind_conflicts JOIN discounts USING (discount_id)
)
SELECT cart_id, candidate_no, false AS is_clone, if(is_stackable, 0, candidate_no) AS path_no,
       discount_id, entity_type, entity_id, code
FROM numbered
UNION ALL
SELECT cart_id, candidate_no, true, candidate_no, discount_id, entity_type, entity_id, code
FROM numbered
WHERE is_stackable AND entity_type = 'Student'
