SELECT prev_device_id AS from_device, device_id AS to_device, km AS distance_km FROM distances
