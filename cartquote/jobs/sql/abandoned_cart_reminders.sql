WITH marked AS (
    SELECT *, as_of > lag(as_of) OVER (PARTITION BY household_id ORDER BY as_of, cart_id)
               + INTERVAL 30 MINUTE AS opens,
           cart_id IN (
               SELECT cart_id FROM invoice_carts JOIN invoices USING (invoice_id)
               WHERE voided_id IS NULL AND cart_id IS NOT NULL
           ) AS is_billed
    FROM carts
    WHERE household_id IS NOT NULL AND as_of IS NOT NULL
), abandoned AS (
    SELECT last(cart_id ORDER BY as_of, cart_id) AS cart_id,
           max(as_of) + INTERVAL 7 DAY AS remind_at
    FROM (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY household_id ORDER BY as_of, cart_id)
                   AS sitting
        FROM marked
    )
    GROUP BY household_id, sitting
    HAVING NOT bool_or(is_billed)
), fresh AS MATERIALIZED (
    WITH carts AS (SELECT * REPLACE (as_of + INTERVAL 7 DAY AS as_of) FROM main.carts)
    SELECT * FROM ${assemble_quote}
)
SELECT cart_id, household_id, remind_at, net_total AS quoted_net,
       (list_total + sum(if(is_deposit, 0, amount)))::DECIMAL(18, 2) AS fresh_net,
       sum(if(is_deposit, amount, 0))::DECIMAL(18, 2) AS fresh_deposit,
       min(expires_at) AS valid_until
FROM abandoned
JOIN cart_summaries USING (cart_id)
JOIN fresh USING (cart_id)
LEFT JOIN discounts ON discount_id = product_id AND NOT is_deposit
GROUP BY cart_id, household_id, remind_at, net_total, list_total
