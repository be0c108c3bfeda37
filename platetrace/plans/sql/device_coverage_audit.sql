SELECT
    device_id,
    count(*) FILTER (source = 'location') AS location_lines,
    count(*) FILTER (source = 'name') AS name_lines,
    count(*) FILTER (source = 'log') AS passages,
    max(ingest_time) AS last_ingest_time,
    CASE WHEN passages = 0 THEN 'idle'
        WHEN location_lines = 0 THEN 'no_location'
        WHEN name_lines = 0 THEN 'no_name'
        ELSE 'ok' END AS status
FROM (
    SELECT device_id, 'log' AS source, ingest_time FROM passages WHERE device_id IS NOT NULL
    UNION ALL
    SELECT device_id, 'location', NULL FROM location_entries
    UNION ALL
    SELECT device_id, 'name', NULL FROM name_entries
)
GROUP BY device_id
