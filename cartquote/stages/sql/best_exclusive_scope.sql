SELECT cart_id, entity_type, coalesce(sum(path_total), 0)::DECIMAL(18, 2) AS scope_total,
       min(step_no) AS first_step, count(*) AS path_count
FROM best_path_per_entity
GROUP BY cart_id, entity_type
QUALIFY 1 = row_number() OVER (
    PARTITION BY cart_id ORDER BY sum(path_total) NULLS FIRST, min(step_no))
