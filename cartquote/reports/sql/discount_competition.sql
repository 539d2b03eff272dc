WITH contenders AS (
    SELECT DISTINCT cart_id, discount_id,
           (cart_id, discount_id) IN (SELECT (cart_id, discount_id) FROM discount_rows) AS won
    FROM prune_kind_conflicts
)
SELECT a.discount_id AS discount_a, b.discount_id AS discount_b, count(*) AS cart_count,
       count(*) FILTER (a.won AND b.won) AS both_won,
       count(*) FILTER (a.won AND NOT b.won) AS only_a_won,
       count(*) FILTER (NOT a.won AND b.won) AS only_b_won,
       count(*) FILTER (NOT a.won AND NOT b.won) AS neither_won
FROM contenders a JOIN contenders b ON a.cart_id = b.cart_id AND a.discount_id < b.discount_id
GROUP BY ALL
