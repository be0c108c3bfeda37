SELECT
    device_id,
    minute,
    avg(speed) AS avg_speed,
    count(plate) AS vehicle_count,
    count(DISTINCT run) AS runs,
    last_run,
    avg(speed) FILTER (run = last_run) AS last_avg_speed,
    count(plate) FILTER (run = last_run) AS last_vehicle_count
FROM (
    SELECT
        *,
        date_trunc('minute', ingest_time) AS run,
        max(run) OVER (PARTITION BY device_id, minute) AS last_run
    FROM counted
)
GROUP BY device_id, minute, last_run
HAVING runs >= 2
