SELECT 'cart_no_household' AS check_name, count(*) AS rows_checked,
       count(*) - count(household_id) AS rows_failed
FROM carts
UNION ALL
SELECT 'cart_no_lines', count(*), count(*) FILTER (cart_id NOT IN (SELECT cart_id FROM cart_lines))
FROM carts
UNION ALL
SELECT 'line_no_cart', count(*), count(*) FILTER (cart_id NOT IN (SELECT cart_id FROM carts))
FROM cart_lines
UNION ALL
SELECT 'line_no_product', count(*),
       count(*) FILTER (product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products))
FROM cart_lines
UNION ALL
SELECT 'line_no_student', count(*), count(*) - count(student_id) FROM cart_lines
UNION ALL
SELECT 'code_no_cart', count(*), count(*) FILTER (cart_id NOT IN (SELECT cart_id FROM carts))
FROM cart_codes
UNION ALL
SELECT 'code_repeated', count(*), count(typed) - count(DISTINCT typed)
FROM (SELECT cart_id || ':' || nullif(lower(rtrim(code, ' ')), '') AS typed FROM cart_codes)
UNION ALL
SELECT 'coverage_repeated', count(*), count(covered) - count(DISTINCT covered)
FROM (SELECT discount_id || ':' || product_id AS covered FROM discount_products)
UNION ALL
SELECT 'item_no_invoice', count(*),
       count(*) FILTER (invoice_id IS NULL OR invoice_id NOT IN (SELECT invoice_id FROM invoices))
FROM invoice_items
