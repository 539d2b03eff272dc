SELECT * EXCLUDE (kind)
FROM (
    SELECT candidate.*, lower(rtrim(kind, ' ')) AS kind
    FROM exclude_redeemed candidate JOIN discounts USING (discount_id)
)
QUALIFY (
    kind IN ('fixedpersession', 'totalpercent')
    AND bool_or(kind = 'fixedpersession') OVER (PARTITION BY cart_id)
    AND bool_or(kind = 'totalpercent') OVER (PARTITION BY cart_id)
    AND row_number() OVER (
        PARTITION BY cart_id, discount_id ORDER BY entity_id NULLS FIRST, line_count, code) > 1
) IS NOT TRUE
