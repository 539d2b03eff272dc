SELECT product_id, count(line_id) AS line_count,
       count(*) FILTER (discount_amount < 0) AS discounted_lines,
       count(*) FILTER (line.price > 0 AND net_price <= 0) AS free_lines,
       coalesce(sum(line.price), 0)::DECIMAL(18, 2) AS list_total,
       coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS discount_total,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS deposit_total,
       count(*) FILTER (amount < deposit) AS reduced_deposits,
       if(list_total > 0, -discount_total / list_total, NULL)::DOUBLE AS discount_rate
FROM products
LEFT JOIN net_lines line USING (product_id)
LEFT JOIN deposit_rows USING (product_id, cart_id, line_id)
GROUP BY product_id
