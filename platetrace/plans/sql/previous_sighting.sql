SELECT plate, prev_time, prev_device_id, pass_time, device_id FROM hops
