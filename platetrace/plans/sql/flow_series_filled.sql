SELECT
    *,
    last_value(avg_speed IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY slot_start)
        AS filled_speed
FROM (
    SELECT
        d.device_id,
        slot_start,
        count(pass_time) > 0 AS observed,
        count(plate) AS vehicle_count,
        avg(speed) AS avg_speed
    FROM (SELECT DISTINCT device_id FROM counted) d
    CROSS JOIN range(TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-05', INTERVAL 15 MINUTE)
        AS slots(slot_start)
    LEFT JOIN counted c
        ON c.device_id = d.device_id AND time_bucket(INTERVAL 15 MINUTE, pass_time) = slot_start
    GROUP BY ALL
)
