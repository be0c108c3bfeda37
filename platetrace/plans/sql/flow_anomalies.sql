WITH hours AS (
    SELECT d.device_id, hour_start, count(plate) AS vehicle_count
    FROM (SELECT DISTINCT device_id FROM counted) d
    CROSS JOIN range(TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-05', INTERVAL 1 HOUR) h(hour_start)
    LEFT JOIN counted c ON c.device_id = d.device_id AND date_trunc('hour', pass_time) = hour_start
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        median(vehicle_count) OVER (
            PARTITION BY device_id, hour(hour_start), isodow(hour_start) > 5
        ) AS expected_count
    FROM hours
)
SELECT
    *,
    (vehicle_count - expected_count) / sqrt(expected_count + 1) AS score,
    if(score > 0, 'surge', 'drop') AS kind
FROM compared
WHERE abs(score) > 3
