SELECT plate, start_time, end_time, origin_device_id, destination_device_id, points FROM trips
