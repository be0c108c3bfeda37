SELECT
    plate, point_no, pass_time, device_id, device_name, x, y,
    (plate, pass_time, device_id) IN (
        SELECT (plate, pass_time, device_id) FROM warnings
        UNION
        SELECT (plate, prev_time, prev_device_id) FROM warnings
    ) AS in_warning
FROM points
LEFT JOIN names USING (device_id)
LEFT JOIN locations USING (device_id)
WHERE plate IN (SELECT plate FROM warnings)
