SELECT 'carts' AS table_name, count(*) AS row_count FROM carts
UNION ALL SELECT 'cart_lines', count(*) FROM cart_lines
UNION ALL SELECT 'cart_codes', count(*) FROM cart_codes
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'discounts', count(*) FROM discounts
UNION ALL SELECT 'discount_products', count(*) FROM discount_products
UNION ALL SELECT 'discount_attributes', count(*) FROM discount_attributes
UNION ALL SELECT 'student_attributes', count(*) FROM student_attributes
UNION ALL SELECT 'discount_codes', count(*) FROM discount_codes
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'invoice_items', count(*) FROM invoice_items
