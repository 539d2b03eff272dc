SELECT cart_id, step_no, path_no, discount_id, line_id, student_id, amount, dropped_links
FROM apply_discounts
JOIN discounts USING (discount_id)
JOIN (SELECT cart_id, step_no, count(*) - 1 AS dropped_links FROM settle_remainder GROUP BY ALL)
    USING (cart_id, step_no)
WHERE once_per_day AND lower(rtrim(kind, ' ')) NOT IN ('fixedpersession', 'totalpercent')
