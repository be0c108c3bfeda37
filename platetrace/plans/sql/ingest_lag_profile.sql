SELECT
    device_id,
    count(*) AS passages,
    min(lag_s) AS min_lag_s,
    list_sort(list(lag_s))[(count(*) + 1) // 2] AS median_lag_s,
    list_sort(list(lag_s))[(99 * count(*) + 99) // 100] AS p99_lag_s,
    max(lag_s) AS max_lag_s,
    count(*) FILTER (lag_s < 0) AS early_rows,
    count(*) FILTER (lag_s > 600) AS late_rows
FROM (SELECT device_id, date_diff('second', pass_time, ingest_time) AS lag_s FROM usable)
GROUP BY device_id
