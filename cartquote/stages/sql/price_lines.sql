SELECT cart_id, line_id, product_id, student_id, price, account_id, deposit, deposit_account_id
FROM cart_lines JOIN products USING (product_id)
