SELECT * FROM match_products ANTI JOIN discount_attributes USING (discount_id)
UNION ALL
SELECT * FROM match_products
SEMI JOIN (SELECT * FROM discount_attributes JOIN student_attributes USING (attribute_id))
    USING (discount_id, student_id)
