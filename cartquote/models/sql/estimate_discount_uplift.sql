WITH trials AS (
    SELECT discount_id, is_withheld, net_total, coalesce(given, 0) AS given,
           (cart_id IN (
               SELECT cart_id FROM invoice_carts JOIN invoices USING (invoice_id)
               WHERE voided_id IS NULL AND cart_id IS NOT NULL
           ))::INT AS converts
    FROM (SELECT DISTINCT * FROM discount_trials)
    JOIN cart_summaries USING (cart_id)
    LEFT JOIN (
        SELECT cart_id, discount_id, -sum(amount) AS given FROM discount_rows GROUP BY ALL
    ) USING (cart_id, discount_id)
), arms AS (
    SELECT discount_id, count(*) FILTER (NOT is_withheld) AS offered_carts,
           count(*) FILTER (is_withheld) AS withheld_carts,
           avg(converts) FILTER (NOT is_withheld) AS offered,
           if(least(offered_carts, withheld_carts) >= 30, avg(converts) FILTER (is_withheld), NULL)
               AS withheld,
           sum(given) FILTER (NOT is_withheld) AS cost,
           sum(net_total + given) FILTER (NOT is_withheld) AS worth
    FROM discounts LEFT JOIN trials USING (discount_id)
    GROUP BY discount_id
)
SELECT discount_id, offered_carts, withheld_carts, offered - withheld AS uplift,
       sqrt(offered * (1 - offered) / offered_carts + withheld * (1 - withheld) / withheld_carts)
           AS std_error,
       if(worth > 0, offered * cost / worth, NULL) AS break_even,
       CASE
           WHEN uplift - break_even > 1.96 * std_error THEN 'pays'
           WHEN break_even - uplift > 1.96 * std_error THEN 'costs'
           ELSE 'unclear'
       END AS verdict
FROM arms
