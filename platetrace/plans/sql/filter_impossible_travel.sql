SELECT
    plate, prev_time, prev_device_id, pass_time, device_id, ingest_time,
    distance_km, gap_s, speed_mps
FROM hops_with_state
WHERE warns
