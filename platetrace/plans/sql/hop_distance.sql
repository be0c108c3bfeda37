SELECT plate, prev_time, prev_device_id, pass_time, device_id, ingest_time, distance_km
FROM hops_with_state
WHERE prev_device_id <> device_id
