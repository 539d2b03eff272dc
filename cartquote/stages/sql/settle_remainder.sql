WITH left_over AS (
    SELECT *, fixed_amount - sum(share) OVER (PARTITION BY cart_id, step_no) AS remainder
    FROM prorate_fixed
), adjusted AS (
    SELECT *,
           if(is_spread AND (line_id, copy_no) = max((line_id, copy_no))
                  FILTER (WHERE abs(share) > abs(remainder)) OVER (PARTITION BY cart_id, step_no),
              remainder, 0)::DECIMAL(18, 2) AS adjustment
    FROM left_over
)
SELECT cart_id, step_no, line_id, copy_no, path_no, discount_id, price,
       (share + adjustment)::DECIMAL(18, 2) AS share, adjustment
FROM adjusted
