SELECT device_id, minute, avg_speed, vehicle_count FROM flow
