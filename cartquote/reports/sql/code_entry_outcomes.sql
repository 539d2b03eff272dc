WITH typed AS (
    SELECT cart_id, coalesce(lower(rtrim(code, ' ')), '') AS plain_code, count(*) AS entry_count
    FROM cart_codes
    GROUP BY ALL
)
SELECT cart_id, plain_code, entry_count,
       CASE
           WHEN plain_code = '' THEN 'blank'
           WHEN count(discount_id) = 0 THEN 'unknown'
           WHEN bool_or(is_issued AND NOT is_applied) THEN 'valid'
           WHEN bool_or(is_applied) THEN 'already_applied'
           WHEN bool_or(is_issued) THEN 'state_unset'
           ELSE 'not_issued'
       END AS outcome
FROM typed
LEFT JOIN discount_codes ON lower(rtrim(code, ' ')) = plain_code AND discount_id IS NOT NULL
GROUP BY cart_id, plain_code, entry_count
