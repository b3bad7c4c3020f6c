"""Column groups, keys and schemas shared across jobs."""

MEASURES = ("temperature", "vibration")

# Columns of a parsed log line.
READING_COLUMNS = ("sensor_id", "event_timestamp", *MEASURES)

# Columns of the equipment lookup.
MACHINE_COLUMNS = ("equipment_id", "code", "group_name")

# Columns of the equipment log: a reading enriched with its machine.
EQUIPMENT_LOG_COLUMNS = (*MACHINE_COLUMNS, *READING_COLUMNS)

# Identifies a failure. When a machine fails, all its sensors log with the same timestamp.
FAILURE_KEY = ("equipment_id", "event_timestamp")

# File names are reused, so identifying an upload requires a composite key.
UPLOAD_KEY = ("file_name", "uploaded_at")

# Identifies an upload that arrived as a standalone file.
ARRIVAL_KEY = ("upload_id", *UPLOAD_KEY)

# Identifies a line by its source upload and line number.
LINE_KEY = (*UPLOAD_KEY, "line_no")

UPLOAD_SCHEMA = "file_name string, uploaded_at timestamp"
LINE_SCHEMA = f"{UPLOAD_SCHEMA}, line_no bigint"

# Schemas of the tables in a data directory.
LOG_LINES_SCHEMA = f"{LINE_SCHEMA}, line string"
INBOX_FILES_SCHEMA = "upload_id bigint, bucket_name string, file_name string, uploaded_at timestamp, content binary"
NOTICES_SCHEMA = (
    "notice_id bigint, bucket_name string, file_name string, received_at timestamp"
)
EQUIPMENT_SCHEMA = "equipment_id bigint, code string, group_name string"
SENSOR_MAP_SCHEMA = "equipment_id bigint, sensor_id bigint"
EXPORTS_SCHEMA = (
    "file_id bigint, file_name string, uploaded_at timestamp, content string"
)
LABELS_SCHEMA = (
    "label_id bigint, equipment_id bigint, failed_at timestamp, cause string"
)
EQUIPMENT_LOG_SCHEMA = f"{EQUIPMENT_SCHEMA}, sensor_id bigint, event_timestamp timestamp, temperature double, vibration double"
