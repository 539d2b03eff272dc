WITH requests AS (
    SELECT cart_id, household_id,
           lag(cart_id) OVER (PARTITION BY household_id, cart_day ORDER BY as_of, cart_id)
               AS previous_cart_id
    FROM normalize_carts
    WHERE household_id IS NOT NULL
)
SELECT requests.cart_id, seen.discount_id, household_id, previous_cart_id,
       coalesce(sum(seen.amount), 0)::DECIMAL(18, 2) AS previous_amount
FROM requests
JOIN discount_rows seen ON seen.cart_id = previous_cart_id
ANTI JOIN discount_rows kept
    ON kept.cart_id = requests.cart_id AND kept.discount_id = seen.discount_id
GROUP BY ALL
