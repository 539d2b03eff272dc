SELECT discount_id, kind, discount_value, discount_scope, min_count, discount_order, account_id,
       expires_at, is_stackable, needs_code, needs_pay_in_full, once_per_day
FROM discounts
WHERE is_active AND min_count > 0 AND lower(rtrim(product_type, ' ')) = 'discount'
