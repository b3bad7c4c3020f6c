-- uses: valid_equipment_exports
SELECT file_id, uploaded_at, place,
       try_cast(item ->> 'equipment_id' AS BIGINT) AS equipment_id,
       item ->> 'code' AS code,
       item ->> 'group_name' AS group_name,
       item
FROM (SELECT *, unnest(objects) AS item, generate_subscripts(objects, 1) AS place FROM valid_equipment_exports)
