WITH matched AS (
    SELECT invoice_id, cart_id AS matched_cart_id, (issued_date - as_of::DATE)::INT AS lag_days
    FROM invoices LEFT JOIN carts ON household_id = customer_id AND as_of::DATE <= issued_date
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY as_of DESC, cart_id DESC) = 1
)
SELECT matched.*, cart_id AS linked_cart_id,
       CASE
           WHEN cart_id IS NULL THEN 'no_link'
           WHEN matched_cart_id IS NULL THEN 'no_match'
           WHEN matched_cart_id = cart_id THEN 'same'
           ELSE 'different'
       END AS agreement
FROM matched LEFT JOIN invoice_carts USING (invoice_id)
