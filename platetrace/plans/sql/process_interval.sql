WITH run AS (
    SELECT TIMESTAMP '2024-02-26 00:00:00' AS run_begin, TIMESTAMP '2024-03-04 08:00:00' AS run_end
),
seen AS (
    SELECT *, lag(pass_time) OVER w AS prev_time, lag(device_id) OVER w AS prev_device_id,
        lead(1) OVER w IS NULL AS is_last
    FROM arrivals, run
    WHERE ingest_time IS NULL OR (ingest_time >= run_begin AND ingest_time < run_end)
    WINDOW w AS (PARTITION BY plate ORDER BY ingest_time NULLS FIRST, pass_time, device_id)
)
SELECT
    'flow' AS store, NULL AS plate, device_id, NULL AS direction, minute AS event_time,
    avg(speed) AS speed, count(plate) AS vehicle_count
FROM counted, run
WHERE ingest_time >= run_begin AND ingest_time < run_end
GROUP BY device_id, minute
UNION ALL
SELECT
    'warning', plate, device_id, NULL, pass_time,
    km * 1000
        / if(pass_time = prev_time, 10000000, abs(date_diff('second', prev_time, pass_time)) + 20)
        AS speed_mps,
    NULL
FROM seen
JOIN distances USING (prev_device_id, device_id)
WHERE km > 3 AND speed_mps > 30
UNION ALL
SELECT DISTINCT 'companion', plate, device_id, direction, minute, NULL::DOUBLE, NULL::BIGINT
FROM sightings, run
WHERE ingest_time >= run_begin AND ingest_time < run_end
UNION ALL
SELECT 'state', plate, device_id, NULL, pass_time, NULL, NULL FROM seen WHERE is_last
