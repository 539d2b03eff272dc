SELECT link.*
FROM candidate_lines link JOIN discounts USING (discount_id)
QUALIFY lower(rtrim(kind, ' ')) IS DISTINCT FROM 'fixedpersession'
    OR NOT is_known
    OR min_count >= row_number() OVER (
        PARTITION BY cart_id, discount_id, entity_id, is_known ORDER BY code, line_id, copy_no)
