SELECT cart_id, discount_id, code, applied.account_id, student_id, description,
       sum(amount)::DECIMAL(18, 2) AS amount
FROM apply_discounts applied
SEMI JOIN choose_paths USING (cart_id, path_no)
JOIN discounts USING (discount_id)
GROUP BY ALL
