SELECT quoted.*, as_of AS priced_at
FROM assemble_quote quoted JOIN normalize_carts USING (cart_id)
