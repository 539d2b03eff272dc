WITH decided AS (
    SELECT cart_id, entity_type, path_total,
           coalesce(path_total, 0) < coalesce(scope_total, 0) AS stack_wins
    FROM (SELECT * FROM path_totals WHERE path_no = 0)
    FULL JOIN best_exclusive_scope USING (cart_id)
)
SELECT cart_id, 0 AS path_no, path_total FROM decided WHERE stack_wins
UNION ALL
SELECT cart_id, path_no, best.path_total
FROM best_path_per_entity best JOIN decided USING (cart_id)
WHERE NOT stack_wins AND best.entity_type IS NOT DISTINCT FROM decided.entity_type
