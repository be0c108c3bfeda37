SELECT
    origin_device_id,
    destination_device_id,
    hour(start_time)::INT AS hour_of_day,
    count(*) AS trips,
    count(DISTINCT plate) AS plates,
    avg(date_diff('second', start_time, end_time)) AS avg_duration_s
FROM trips
WHERE points >= 2
GROUP BY ALL
