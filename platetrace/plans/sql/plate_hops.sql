SELECT plate, prev_time, prev_device_id, pass_time, device_id, distance_km, gap_s, speed_mps
FROM hops
