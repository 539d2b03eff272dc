WITH qualified AS (
    SELECT * FROM code_candidates
    UNION ALL BY NAME
    SELECT *, '' AS code FROM auto_candidates
), billed AS (
    SELECT discount_id, issued_date, customer_id, person_id,
           lower(rtrim(person_type, ' ')) AS person_type
    FROM invoices
    JOIN invoice_items USING (invoice_id)
    JOIN discounts ON discount_id = product_id
    WHERE once_per_day AND voided_id IS NULL
)
SELECT q.*
FROM qualified q
JOIN normalize_carts cart USING (cart_id)
ANTI JOIN billed own
    ON own.discount_id = q.discount_id AND own.issued_date = cart.cart_day
    AND own.person_id = q.entity_id AND own.person_type = lower(q.entity_type)
ANTI JOIN billed paid
    ON paid.discount_id = q.discount_id AND paid.issued_date = cart.cart_day
    AND paid.customer_id = if(q.entity_type = 'Student', NULL, cart.household_id)
