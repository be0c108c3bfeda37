SELECT
    device_id,
    ingest_time::DATE AS ingest_date,
    count(*) AS passages,
    count(*) FILTER (NOT has_plate) AS unread_plates,
    count(*) - count(pass_time) AS bad_times,
    count(*) FILTER (speed_raw = '0') AS zero_speeds,
    count(*) - count(speed) AS bad_speeds,
    count(*) - count(DISTINCT (plate, pass_time_raw, direction, lane, speed_raw)) AS repeats,
    avg((NOT has_plate)::INT) AS unread_rate
FROM typed
GROUP BY ALL
