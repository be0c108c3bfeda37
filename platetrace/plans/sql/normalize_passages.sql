SELECT
    *,
    CASE WHEN device_id IS NULL THEN 'no_device' WHEN pass_time IS NULL THEN 'bad_time' END
        AS reject_reason
FROM typed
