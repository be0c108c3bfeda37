SELECT
    plate, pass_time, device_id,
    device_id || '-' || translate(left(pass_time::VARCHAR, 16), ' :', '--') AS row_key
FROM usable
