WITH households AS (
    SELECT household_id AS id FROM carts WHERE household_id IS NOT NULL
    EXCEPT SELECT household_id FROM carts WHERE as_of IS NULL OR as_of >= DATE '2025-01-01'
    EXCEPT SELECT customer_id FROM invoices
    WHERE issued_date IS NULL OR issued_date >= DATE '2025-01-01'
), gone AS (
    SELECT cart_id AS id FROM carts SEMI JOIN households ON household_id = households.id
), students AS (
    SELECT student_id AS id FROM cart_lines SEMI JOIN gone ON cart_id = gone.id
    WHERE student_id IS NOT NULL
    EXCEPT SELECT student_id FROM cart_lines ANTI JOIN gone ON cart_id = gone.id
), fates AS (
    SELECT 'carts' AS table_name, cart_id IN (FROM gone) AS is_removed, false AS is_changed
    FROM carts
    UNION ALL SELECT 'cart_lines', cart_id IN (FROM gone), false FROM cart_lines
    UNION ALL SELECT 'cart_codes', cart_id IN (FROM gone), false FROM cart_codes
    UNION ALL SELECT 'invoice_carts', cart_id IN (FROM gone), false FROM invoice_carts
    UNION ALL SELECT 'discount_trials', cart_id IN (FROM gone), false FROM discount_trials
    UNION ALL SELECT 'student_attributes', student_id IN (FROM students), false
    FROM student_attributes
    UNION ALL SELECT 'invoices', false, customer_id IN (FROM households)
        OR lower(rtrim(person_type, ' ')) = 'household' AND person_id IN (FROM households)
        OR lower(rtrim(person_type, ' ')) = 'student' AND person_id IN (FROM students)
    FROM invoices
)
SELECT table_name, count(fates.table_name) - count(*) FILTER (is_removed) AS rows_kept,
       count(*) FILTER (is_removed) AS rows_removed, count(*) FILTER (is_changed) AS rows_changed
FROM unnest([
    'carts', 'cart_lines', 'cart_codes', 'invoice_carts', 'discount_trials', 'student_attributes',
    'invoices'
]) AS purged(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
