SELECT cart_id, 'negative_net' AS anomaly FROM net_lines WHERE price >= 0 AND net_price < 0
UNION SELECT cart_id, 'surcharge' FROM granted_amounts WHERE amount > 0
UNION SELECT cart_id, 'null_value' FROM granted_amounts JOIN discounts USING (discount_id)
    WHERE amount < 0 AND discount_value IS NULL
UNION SELECT cart_id, 'empty_path_won' FROM choose_paths WHERE path_total IS NULL
UNION SELECT cart_id, 'zero_price_sum' FROM prorate_fixed
    WHERE is_spread GROUP BY cart_id, step_no HAVING sum(price) = 0
UNION SELECT cart_id, 'too_many_steps' FROM sequence_steps WHERE NOT within_limit
