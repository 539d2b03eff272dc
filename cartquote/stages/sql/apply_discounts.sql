-- Each turn of the recursion applies one more step of every path. Money is in cents, and
-- raw / unit is a link's amount before rounding.
WITH RECURSIVE due AS MATERIALIZED (
    SELECT cart_id, step_no, line_id, copy_no, path_no, discount_id, step.entity_type, entity_id,
           code, product_id, student_id, coalesce(account_id, product_account_id) AS account_id,
           dense_rank() OVER (PARTITION BY cart_id, path_no ORDER BY step_no) AS turn,
           (link.price * 100::HUGEINT)::HUGEINT AS price,
           (share * 100::HUGEINT)::HUGEINT AS share,
           (exact_price * 100::HUGEINT)::HUGEINT AS target,
           (percent_rate * 10000::HUGEINT)::HUGEINT AS line_rate,
           (total_rate * 10000::HUGEINT)::HUGEINT AS cart_rate,
           (total * 100::HUGEINT)::HUGEINT AS list_total,
           line_count,
           10000 * line_count AS unit,
           once_per_day AND lower(rtrim(kind, ' ')) NOT IN ('fixedpersession', 'totalpercent')
               AS keeps_one
    FROM settle_remainder
    JOIN sequence_steps step USING (cart_id, step_no, path_no, discount_id)
    JOIN cap_session_lines link USING (cart_id, discount_id, entity_id, code, line_id, copy_no)
    JOIN derive_terms USING (cart_id, discount_id, entity_id, code)
    JOIN discounts USING (discount_id)
    JOIN (SELECT cart_id, total FROM cart_totals WHERE entity_type IS NULL) USING (cart_id)
), progress AS (
    SELECT DISTINCT cart_id, path_no, 0::BIGINT AS turn,
           []::STRUCT(line_id BIGINT, copy_no INT, cents BIGINT)[] AS latest,
           []::STRUCT(line_id BIGINT, copy_no INT, cents BIGINT)[] AS so_far
    FROM due
    UNION ALL
    SELECT cart_id, path_no, turn,
           list({line_id: line_id, copy_no: copy_no, cents: cents}),
           any_value(so_far) || list({line_id: line_id, copy_no: copy_no, cents: cents})
    FROM (
        SELECT *,
               CASE
                   WHEN target IS NOT NULL THEN target - price
                   WHEN balance * unit + raw > 0
                       THEN sign(raw) * ((2 * abs(raw) + unit) // (2 * unit))
                   ELSE -balance
               END::BIGINT AS cents
        FROM (
            SELECT due.*, so_far,
                   price + coalesce(
                       list_sum([e.cents FOR e IN so_far IF e.line_id = due.line_id]), 0
                   ) AS balance,
                   share * unit + line_rate * price * line_count + cart_rate
                       * (list_total + coalesce(list_sum([e.cents FOR e IN so_far]), 0)) AS raw
            FROM progress
            JOIN due ON due.cart_id = progress.cart_id AND due.path_no = progress.path_no
                AND due.turn = progress.turn + 1
        )
        QUALIFY keeps_one IS NOT TRUE OR 1 = row_number() OVER (
            PARTITION BY cart_id, path_no ORDER BY cents NULLS FIRST, line_id, copy_no)
    )
    GROUP BY cart_id, path_no, turn
)
SELECT cart_id, step_no, line_id, copy_no, path_no, discount_id, entity_type, entity_id, code,
       product_id, student_id, account_id, (cents * 0.01)::DECIMAL(18, 2) AS amount
FROM due
JOIN (SELECT cart_id, path_no, turn, unnest(latest, recursive := true) FROM progress)
    USING (cart_id, path_no, turn, line_id, copy_no)
