SELECT
    device_id,
    time_bucket(INTERVAL 5 MINUTE, pass_time) - to_minutes(back) AS period_start,
    period_start + INTERVAL 15 MINUTE AS period_end,
    avg(speed) AS avg_speed,
    count(plate) AS vehicle_count
FROM counted, (VALUES (0), (5), (10)) shifts(back)
WHERE abs(epoch_us(ingest_time) - epoch_us(pass_time)) <= 600000000
GROUP BY device_id, period_start
