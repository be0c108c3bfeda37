SELECT *
FROM passages
WINDOW copies AS (
    PARTITION BY plate, pass_time_raw, direction, device_id, lane, speed_raw ORDER BY ingest_time
)
QUALIFY coalesce(ingest_time > lag(ingest_time) OVER copies + INTERVAL 3600 SECOND, true)
