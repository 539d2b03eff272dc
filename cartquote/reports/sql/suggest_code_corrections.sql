WITH mistyped AS (
    SELECT plain_code, sum(entry_count)::BIGINT AS entry_count,
           list_distinct(string_split(plain_code, '')) AS letters
    FROM code_entry_outcomes WHERE outcome = 'unknown'
    GROUP BY plain_code
), usable AS (
    SELECT DISTINCT lower(rtrim(code, ' ')) AS usable_code FROM discount_codes
    WHERE is_issued AND NOT is_applied AND discount_id IS NOT NULL AND rtrim(code, ' ') != ''
), measured AS (
    -- The distance here counts bytes, so each character is first replaced by a single byte.
    SELECT plain_code, usable_code, levenshtein(spelled[1], spelled[2])::INT AS edit_distance
    FROM (
        SELECT *, [
            array_to_string([
                chr(1 + coalesce(list_position(letters, letter), 0))
                FOR letter IN string_split(code, '')
            ], '')
            FOR code IN [plain_code, usable_code]
        ] AS spelled
        FROM mistyped JOIN usable ON abs(length(plain_code) - length(usable_code)) <= 2
    )
    WHERE edit_distance <= 2
    QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY plain_code)
)
SELECT plain_code, entry_count, min(usable_code) AS suggested_code, edit_distance,
       count(usable_code) AS nearest_count
FROM mistyped LEFT JOIN measured USING (plain_code)
GROUP BY ALL
