SELECT
    *,
    vehicle_count
        / nullif(sum(vehicle_count) OVER (PARTITION BY device_id, pass_date, direction), 0)
        AS lane_share
FROM (
    SELECT
        device_id, pass_time::DATE AS pass_date, direction, lane,
        count(plate) AS vehicle_count,
        avg(speed) AS avg_speed
    FROM counted
    GROUP BY ALL
)
