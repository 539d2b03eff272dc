WITH linked AS (
    SELECT *, '' AS code, 0 AS pair_no
    FROM filter_attributes SEMI JOIN auto_candidates USING (cart_id, discount_id, entity_id)
    UNION ALL
    SELECT matched.*, code, unnest(range(pair_count))
    FROM filter_attributes matched
    SEMI JOIN code_candidates USING (cart_id, discount_id, entity_id)
    JOIN valid_codes USING (cart_id, discount_id)
)
SELECT cart_id, discount_id, entity_type, entity_id, code, line_id,
       row_number() OVER (PARTITION BY cart_id, discount_id, code, line_id)::INT AS copy_no,
       linked.product_id, student_id, products.product_id IS NOT NULL AS is_known, price,
       account_id AS product_account_id
FROM linked LEFT JOIN products ON linked.product_id = products.product_id
