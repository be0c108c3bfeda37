SELECT DISTINCT
    concat_ws('-', device_id, coalesce(direction, 'null'), left(minute::VARCHAR, 16)) AS row_key,
    plate AS cell_value
FROM sightings
