WITH stock AS (
    SELECT discount_id, lower(rtrim(code, ' ')) AS plain_code,
           CASE
               WHEN bool_or(is_issued AND NOT is_applied) THEN 'usable'
               WHEN bool_or(is_applied) THEN 'used'
           END AS state
    FROM discount_codes
    WHERE rtrim(code, ' ') != ''
    GROUP BY ALL
)
SELECT discount_id, count(plain_code) AS code_count,
       count(*) FILTER (state = 'usable') AS usable_codes,
       count(*) FILTER (state = 'used') AS used_codes,
       if(lower(rtrim(kind, ' ')) IN ('fixed', 'fixedpersession'),
          usable_codes * round(discount_value, 2), NULL)::DECIMAL(18, 2) AS face_total
FROM discounts LEFT JOIN stock USING (discount_id)
WHERE needs_code
GROUP BY discount_id, kind, discount_value
