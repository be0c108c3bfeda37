"""Explicit schemas for the input tables. Input schemas are never inferred."""

PASSAGES = (
    "plate string, pass_time_raw string, direction string, device_id string, lane string, "
    "speed_raw string, ingest_time timestamp"
)
FILE_LINES = "line_no bigint, line_text string"
CELLS = "row_key string, cell_value string"
PLATE_REVIEWS = (
    "review_id bigint, plate string, reviewed_at timestamp, is_cloned boolean"
)

# The columns a camera sends; the database adds ingest_time.
READ_COLUMNS = ("plate", "pass_time_raw", "direction", "device_id", "lane", "speed_raw")
