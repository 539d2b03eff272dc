WITH gaps AS (
    SELECT *, as_of > lag(as_of) OVER (PARTITION BY household_id ORDER BY as_of, cart_id)
               + INTERVAL 30 MINUTE AS opens
    FROM carts
    WHERE household_id IS NOT NULL AND as_of IS NOT NULL
), placed AS (
    SELECT cart_id, household_id, min(as_of) OVER sitting AS session_start,
           max(as_of) OVER sitting + INTERVAL 30 MINUTE AS held_until,
           arg_min(cart_id, (as_of, cart_id)) OVER sitting AS first_cart_id
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY household_id ORDER BY as_of, cart_id)
                   AS sitting_no
        FROM gaps
    )
    WINDOW sitting AS (PARTITION BY household_id, sitting_no)
), holds AS (
    SELECT DISTINCT lower(rtrim(code, ' ')) AS plain_code, placed.* EXCLUDE (cart_id)
    FROM placed JOIN valid_codes USING (cart_id)
)
SELECT own.plain_code, own.household_id, own.session_start, count(*) AS rival_count,
       first(rival.first_cart_id ORDER BY rival.session_start, rival.first_cart_id)
           AS first_rival_cart_id
FROM holds own
JOIN holds rival ON own.plain_code = rival.plain_code AND own.household_id != rival.household_id
    AND own.session_start <= rival.held_until AND rival.session_start <= own.held_until
GROUP BY ALL
