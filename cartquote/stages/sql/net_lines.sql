SELECT cart_id, line_id, product_id, student_id, price,
       coalesce(saved, 0)::DECIMAL(18, 2) AS discount_amount,
       (price + coalesce(saved, 0))::DECIMAL(18, 2) AS net_price
FROM price_lines
SEMI JOIN carts USING (cart_id)
LEFT JOIN (
    SELECT cart_id, line_id, sum(amount) AS saved
    FROM apply_discounts SEMI JOIN choose_paths USING (cart_id, path_no)
    GROUP BY ALL
) USING (cart_id, line_id)
