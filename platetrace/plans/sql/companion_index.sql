SELECT device_id, direction, minute, plates, plate_count FROM buckets
