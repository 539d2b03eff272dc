WITH billed AS (
    SELECT *,
           if(lower(rtrim(discount_scope, ' ')) = 'percamper', 'Student', 'Household')
               AS holder_type,
           if(holder_type = 'Student', person_id, customer_id) AS holder_id
    FROM invoices JOIN invoice_items USING (invoice_id) JOIN discounts ON product_id = discount_id
    WHERE once_per_day AND voided_id IS NULL AND issued_date IS NOT NULL
)
SELECT discount_id, holder_id, issued_date, holder_type,
       count(DISTINCT invoice_id) AS invoice_count,
       min(invoice_id) AS first_invoice_id, max(invoice_id) AS last_invoice_id
FROM billed
WHERE holder_id IS NOT NULL
    AND (holder_type = 'Household' OR lower(rtrim(person_type, ' ')) = 'student')
GROUP BY ALL
HAVING invoice_count > 1
