SELECT
    prev_device_id AS from_device,
    device_id AS to_device,
    hour(prev_time)::INT AS hour_of_day,
    count(*) AS legs,
    count(DISTINCT plate) AS plates,
    list_sort(list(duration_s))[(count(*) + 1) // 2] AS median_s,
    list_sort(list(duration_s))[(95 * count(*) + 99) // 100] AS p95_s,
    avg(duration_s) AS avg_s
FROM legs
GROUP BY ALL
