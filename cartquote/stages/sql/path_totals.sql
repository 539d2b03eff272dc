SELECT cart_id, path_no, count(DISTINCT step_no) AS step_count, min(step_no) AS first_step,
       sum(amount)::DECIMAL(18, 2) AS path_total
FROM sequence_steps LEFT JOIN apply_discounts USING (cart_id, path_no, step_no)
GROUP BY cart_id, path_no
