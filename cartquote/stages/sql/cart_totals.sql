WITH whole AS (
    SELECT cart_id, household_id, sum(price)::DECIMAL(18, 2) AS total
    FROM carts LEFT JOIN price_lines USING (cart_id)
    GROUP BY cart_id, household_id
)
SELECT cart_id, 'Student' AS entity_type, student_id AS entity_id,
       sum(price)::DECIMAL(18, 2) AS total
FROM carts JOIN price_lines USING (cart_id)
GROUP BY cart_id, student_id
UNION ALL SELECT cart_id, 'Household', household_id, total FROM whole
UNION ALL SELECT cart_id, NULL, 0, total FROM whole
