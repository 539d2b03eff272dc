WITH quoted AS (
    SELECT household_id, cart_day AS business_day, discount_id, count(DISTINCT cart_id) AS quotes
    FROM discount_rows JOIN normalize_carts USING (cart_id)
    GROUP BY ALL
), billed AS (
    SELECT customer_id AS household_id, issued_date AS business_day, discount_id,
           count(DISTINCT invoice_id) AS bills
    FROM invoices JOIN invoice_items USING (invoice_id) JOIN discounts ON product_id = discount_id
    WHERE voided_id IS NULL
    GROUP BY ALL
)
SELECT household_id, business_day, discount_id,
       coalesce(quotes, 0) AS cart_count, coalesce(bills, 0) AS invoice_count,
       CASE
           WHEN bills IS NULL THEN 'quoted_only' WHEN quotes IS NULL THEN 'billed_only' ELSE 'both'
       END AS status
FROM quoted FULL JOIN billed USING (household_id, business_day, discount_id)
WHERE household_id IS NOT NULL AND business_day IS NOT NULL
