-- uses: exports
WITH arrays AS (
    SELECT file_id, uploaded_at, try_cast(content AS JSON) AS document, json_extract(document, '$[*]') AS objects
    FROM exports
    WHERE ends_with(file_name, '.json')
)
SELECT file_id, uploaded_at, objects
FROM arrays
WHERE json_type(document) = 'ARRAY'
  AND len([item FOR item IN objects
           IF json_type(item) <> 'OBJECT'
           OR json_type(item, '$.equipment_id') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
           OR try_cast(json_extract_string(item, '$.equipment_id') AS HUGEINT) > 9223372036854775807
           OR json_type(item, '$.code') NOT IN ('VARCHAR', 'NULL')
           OR json_type(item, '$.group_name') NOT IN ('VARCHAR', 'NULL')]) = 0
