SELECT cart_id, discount_id AS product_id, coalesce(description, '') AS product_desc,
       code AS waiver_code, coalesce(amount, 0)::DECIMAL(18, 2) AS amount, false AS is_deposit,
       account_id, coalesce(student_id, 0) AS student_id
FROM discount_rows
UNION ALL
SELECT cart_id, product_id, product_desc, '', amount, true, account_id, coalesce(student_id, 0)
FROM deposit_rows
