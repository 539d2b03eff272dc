SELECT * FROM apply_discounts SEMI JOIN choose_paths USING (cart_id, path_no)
