SELECT plate, prev_time, prev_device_id, pass_time, device_id, duration_s + 20 AS gap_s, fastest_s
FROM steps
JOIN fastest ON from_device = prev_device_id AND to_device = device_id
WHERE 3 * gap_s < fastest_s
