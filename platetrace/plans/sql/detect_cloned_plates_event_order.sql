SELECT
    plate,
    prev_time,
    prev_device_id,
    (SELECT device_name FROM names n WHERE n.device_id = s.prev_device_id) AS prev_device_name,
    pass_time,
    device_id,
    (SELECT device_name FROM names n WHERE n.device_id = s.device_id) AS device_name,
    km AS distance_km,
    if(duration_s = 0, 10000000, duration_s + 20) AS gap_s,
    km * 1000 / gap_s AS speed_mps
FROM steps s
JOIN distances USING (prev_device_id, device_id)
WHERE speed_mps > 30 AND km > 3
