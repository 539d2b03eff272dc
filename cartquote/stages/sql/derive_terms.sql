WITH valued AS (
    SELECT discount_id, lower(rtrim(kind, ' ')) AS kind, discount_value,
           sign(discount_value) * 0.01 * (
               (abs(discount_value * 10000::HUGEINT)::HUGEINT + 50::HUGEINT * min_count)
               // (100::HUGEINT * min_count))::BIGINT AS per_session
    FROM active_discounts
)
SELECT candidate.*,
       CASE kind
           WHEN 'fixed' THEN round(discount_value, 2) WHEN 'fixedpersession' THEN per_session ELSE 0
       END::DECIMAL(18, 2) AS fixed_amount,
       if(kind = 'percent', discount_value, 0)::DECIMAL(18, 4) AS percent_rate,
       if(kind = 'totalpercent', discount_value, 0)::DECIMAL(18, 4) AS total_rate,
       if(kind = 'exact', round(discount_value, 2), NULL)::DECIMAL(18, 2) AS exact_price
FROM prune_kind_conflicts candidate JOIN valued USING (discount_id)
