WITH speeds AS (SELECT * FROM usable WHERE speed > 0),
free AS (
    SELECT device_id, list_sort(list(speed))[(85 * count(*) + 99) // 100] AS free_speed
    FROM speeds
    GROUP BY device_id
),
quarters AS (
    SELECT
        device_id,
        time_bucket(INTERVAL 15 MINUTE, pass_time) AS quarter_start,
        count(*) AS readings,
        list_sort(list(speed))[(count(*) + 1) // 2] AS median_speed
    FROM speeds
    GROUP BY ALL
),
congested AS (
    SELECT
        *,
        lag(quarter_start) OVER (PARTITION BY device_id ORDER BY quarter_start)
            IS DISTINCT FROM quarter_start - INTERVAL 15 MINUTE AS begins
    FROM quarters
    JOIN free USING (device_id)
    WHERE readings >= 3 AND median_speed < free_speed / 2
)
SELECT
    device_id,
    min(quarter_start) AS start_time,
    max(quarter_start) + INTERVAL 15 MINUTE AS end_time,
    sum(readings)::BIGINT AS readings,
    min(median_speed) AS lowest_median,
    free_speed
FROM (
    SELECT
        *,
        count(*) FILTER (begins) OVER (PARTITION BY device_id ORDER BY quarter_start) AS episode
    FROM congested
)
GROUP BY device_id, episode, free_speed
