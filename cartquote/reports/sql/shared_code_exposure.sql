WITH used AS (
    SELECT *, first(cart_id) OVER (PARTITION BY discount_id, code ORDER BY as_of, cart_id)
               AS first_cart_id
    FROM discount_rows JOIN normalize_carts USING (cart_id)
    WHERE code != ''
)
SELECT discount_id, code, count(DISTINCT household_id) AS household_count,
       count(DISTINCT cart_id) AS cart_count, first_cart_id,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS discount_total,
       coalesce(sum(amount) FILTER (cart_id != first_cart_id), 0)::DECIMAL(18, 2) AS later_total
FROM used
GROUP BY discount_id, code, first_cart_id
HAVING household_count > 1
