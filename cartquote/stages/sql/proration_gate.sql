WITH fixed_pairs AS (
    SELECT cart_id, step_no
    FROM sequence_steps
    JOIN cap_session_lines USING (cart_id, discount_id, entity_id, code)
    JOIN split_household_codes USING (cart_id, discount_id, entity_id, code)
    JOIN discounts USING (discount_id)
    WHERE fixed_amount != 0 AND account_id IS NULL
)
SELECT cart_id, count(step_no) AS fixed_links, count(step_no) > 1 AS is_prorated
FROM carts LEFT JOIN fixed_pairs USING (cart_id)
GROUP BY cart_id
