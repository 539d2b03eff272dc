WITH weighed AS (
    SELECT cart_id, step_no, line_id, copy_no, path_no, discount_id, price, fixed_amount,
           coalesce(is_prorated AND fixed_amount != 0, false) AS is_spread,
           (fixed_amount * 100::HUGEINT)::HUGEINT * (price * 100::HUGEINT)::HUGEINT AS part,
           (sum(price) OVER (PARTITION BY cart_id, step_no) * 100::HUGEINT)::HUGEINT AS whole
    FROM sequence_steps
    JOIN cap_session_lines USING (cart_id, discount_id, entity_id, code)
    JOIN split_household_codes USING (cart_id, discount_id, entity_id, code)
    JOIN proration_gate USING (cart_id)
    WHERE within_limit AND is_known
)
SELECT * EXCLUDE (part, whole),
       CASE
           WHEN NOT is_spread THEN fixed_amount
           WHEN price IS NULL THEN NULL
           WHEN whole = 0 THEN 0
           ELSE sign(part) * sign(whole) * 0.01
               * ((2 * abs(part) + abs(whole)) // (2 * abs(whole)))::BIGINT
       END::DECIMAL(18, 2) AS share
FROM weighed
