SELECT plate, pass_time IS NOT NULL AS found, pass_time, device_id
FROM (SELECT DISTINCT plate FROM plate_reviews)
LEFT JOIN last_seen USING (plate)
