SELECT
    plate, ingest_time, pass_time, device_id, device_name,
    count(warns) OVER (PARTITION BY plate ORDER BY ingest_time, pass_time, device_id)
        AS warnings_so_far
FROM (SELECT DISTINCT plate, ingest_time, pass_time, device_id FROM sightings)
LEFT JOIN (SELECT plate, ingest_time, pass_time, device_id, warns FROM warnings)
    USING (plate, ingest_time, pass_time, device_id)
LEFT JOIN names USING (device_id)
QUALIFY warnings_so_far > 0
