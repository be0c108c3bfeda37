SELECT plate, pass_time, direction, device_id, lane, speed_raw, speed, ingest_time FROM usable
