SELECT (3 - bit_count(grouping(month_start, scope_name, discount_id)))::INT AS depth,
       month_start, scope_name, discount_id,
       count(DISTINCT cart_id) AS cart_count,
       count(DISTINCT household_id) AS household_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS discount_total
FROM (
    SELECT *, date_trunc('month', cart_day)::DATE AS month_start,
           coalesce(entity_type, 'Unscoped') AS scope_name
    FROM granted_amounts JOIN normalize_carts USING (cart_id)
)
GROUP BY ROLLUP (month_start, scope_name, discount_id)
HAVING count(*) > 0
