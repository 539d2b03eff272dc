WITH checked AS (
    SELECT * REPLACE (lower(rtrim(kind, ' ')) AS kind)
    FROM discounts
    WHERE is_active AND lower(rtrim(product_type, ' ')) = 'discount'
), covered AS (
    SELECT discount_id, product_id, count(*) AS listings
    FROM discount_products
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), usable AS (
    SELECT * FROM discount_codes WHERE is_issued AND NOT is_applied AND rtrim(code, ' ') != ''
)
SELECT discount_id, 'no_minimum' AS problem FROM checked WHERE min_count IS NULL OR min_count < 1
UNION ALL SELECT discount_id, 'code_flag_unset' FROM checked WHERE needs_code IS NULL
UNION ALL SELECT discount_id, 'no_coverage' FROM checked ANTI JOIN covered USING (discount_id)
UNION ALL SELECT discount_id, 'repeated_coverage' FROM checked
    SEMI JOIN (SELECT * FROM covered WHERE listings > 1) USING (discount_id)
UNION ALL SELECT discount_id, 'no_usable_code' FROM checked ANTI JOIN usable USING (discount_id)
    WHERE needs_code
UNION ALL SELECT discount_id, 'unknown_kind' FROM checked
    WHERE (kind IN ('fixed', 'fixedpersession', 'percent', 'totalpercent', 'exact')) IS NOT TRUE
UNION ALL SELECT discount_id, 'null_value' FROM checked WHERE discount_value IS NULL
UNION ALL SELECT discount_id, 'surcharge' FROM checked
    WHERE discount_value > 0 AND kind IN ('fixed', 'fixedpersession', 'percent', 'totalpercent')
UNION ALL SELECT discount_id, 'rate_too_large' FROM checked
    WHERE discount_value < -1 AND kind IN ('percent', 'totalpercent')
