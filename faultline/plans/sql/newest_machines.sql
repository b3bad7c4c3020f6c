-- uses: exported_machines
SELECT * FROM exported_machines
WHERE equipment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY equipment_id ORDER BY uploaded_at DESC, file_id DESC, place DESC) = 1
