SELECT plate, pass_time, device_id FROM stored
