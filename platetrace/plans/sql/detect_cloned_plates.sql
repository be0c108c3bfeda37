SELECT
    plate, prev_time, prev_device_id, prev_device_name, pass_time, device_id, device_name,
    distance_km, gap_s, speed_mps
FROM warnings
