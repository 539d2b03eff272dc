SELECT cart_id, household_id,
       coalesce(additional_deposit, false) AS additional_deposit,
       coalesce(pay_in_full, false) AS pay_in_full,
       coalesce(as_of, TIMESTAMP '2026-01-01') AS as_of,
       coalesce(as_of, TIMESTAMP '2026-01-01')::DATE AS cart_day
FROM carts
