SELECT attribute_id,
       row_number() OVER (PARTITION BY attribute_id ORDER BY sum(amount), discount_id)::INT
           AS rank_no,
       discount_id, sum(amount)::DECIMAL(18, 2) AS discount_total,
       count(DISTINCT student_id) AS student_count
FROM discount_rows JOIN (SELECT DISTINCT * FROM student_attributes) USING (student_id)
WHERE attribute_id IS NOT NULL
GROUP BY attribute_id, discount_id
HAVING sum(amount) < 0
QUALIFY rank_no <= 5
