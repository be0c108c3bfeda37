SELECT
    device_id,
    minute,
    avg(speed) AS avg_speed,
    count(plate) AS vehicle_count,
    count(DISTINCT ingest_time::DATE) AS loads,
    max(ingest_time::DATE) AS last_load
FROM counted
GROUP BY ALL
