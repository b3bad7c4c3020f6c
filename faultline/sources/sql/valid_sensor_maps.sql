-- uses: exports
WITH split AS (
    SELECT file_id, uploaded_at,
           [string_split(line, ';') FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS cells
    FROM exports
    WHERE ends_with(file_name, '.csv')
), ids AS (
    SELECT *,
           [line[list_position(cells[1], 'equipment_id')] FOR line IN cells[2:]] AS machines,
           [line[list_position(cells[1], 'sensor_id')] FOR line IN cells[2:]] AS sensors
    FROM split
)
SELECT file_id, uploaded_at, machines, sensors
FROM ids
WHERE len([title FOR title IN cells[1] IF title = 'equipment_id']) = 1
  AND len([title FOR title IN cells[1] IF title = 'sensor_id']) = 1
  AND list_unique([len(line) FOR line IN cells]) = 1
  AND len([id FOR id IN machines || sensors
           IF id <> '' AND (NOT regexp_full_match(id, '[-+]?\d+') OR try_cast(id AS BIGINT) IS NULL)]) = 0
