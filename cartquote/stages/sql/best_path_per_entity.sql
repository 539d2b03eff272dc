SELECT cart_id, path_no, entity_type, entity_id, discount_id, step_no, path_total
FROM path_totals JOIN sequence_steps USING (cart_id, path_no)
WHERE path_no > 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY cart_id, entity_type, entity_id ORDER BY path_total NULLS FIRST, step_no)
