SELECT cart_id, discount_id, min(listed.code) AS code, count(*) AS pair_count
FROM cart_codes typed
JOIN discount_codes listed ON lower(rtrim(typed.code, ' ')) = lower(rtrim(listed.code, ' '))
WHERE rtrim(typed.code, ' ') != '' AND discount_id IS NOT NULL AND is_issued AND NOT is_applied
GROUP BY cart_id, discount_id, lower(rtrim(typed.code, ' '))
