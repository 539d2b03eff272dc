WITH covering AS (
    SELECT DISTINCT cart_id, discount_id, expires_at < as_of AS is_expired, needs_code,
           (cart_id, discount_id) AS pair
    FROM normalize_carts
    JOIN cart_lines USING (cart_id)
    JOIN discount_products USING (product_id)
    JOIN discounts USING (discount_id)
)
SELECT cart_id, discount_id,
       CASE
           WHEN needs_code IS NULL OR discount_id NOT IN (SELECT discount_id FROM active_discounts)
               THEN 'inactive'
           WHEN is_expired THEN 'expired'
           WHEN pair NOT IN (SELECT (cart_id, discount_id) FROM match_products)
               THEN 'not_paid_in_full'
           WHEN pair NOT IN (SELECT (cart_id, discount_id) FROM filter_attributes)
               THEN 'no_attribute'
           WHEN needs_code AND pair NOT IN (SELECT (cart_id, discount_id) FROM valid_codes)
               THEN 'no_code'
           WHEN pair NOT IN (SELECT (cart_id, discount_id) FROM auto_candidates)
               AND pair NOT IN (SELECT (cart_id, discount_id) FROM code_candidates)
               THEN 'below_minimum'
           WHEN pair NOT IN (SELECT (cart_id, discount_id) FROM exclude_redeemed) THEN 'redeemed'
           WHEN pair NOT IN (SELECT (cart_id, discount_id) FROM discount_rows) THEN 'not_chosen'
           ELSE 'granted'
       END AS outcome
FROM covering
