SELECT cart_id, line_id, product_id, student_id, concat(description, ' Deposit') AS product_desc,
       coalesce(if(base < deposit, greatest(base, 0), deposit), 0)::DECIMAL(18, 2) AS amount,
       coalesce(deposit_account_id, account_id) AS account_id
FROM (
    SELECT *, net_price + if(additional_deposit, deposit, 0) AS base
    FROM net_lines JOIN products USING (product_id) JOIN carts USING (cart_id)
)
