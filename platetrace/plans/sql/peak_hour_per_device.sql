SELECT *, peak_count / nullif(day_count, 0) AS peak_share
FROM (
    SELECT
        device_id,
        minute::DATE AS pass_date,
        minute AS peak_start,
        sum(vehicle_count) OVER (
            d ORDER BY minute RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING
        )::BIGINT AS peak_count,
        (sum(vehicle_count) OVER d)::BIGINT AS day_count
    FROM flow
    WINDOW d AS (PARTITION BY device_id, minute::DATE)
)
QUALIFY row_number() OVER (
    PARTITION BY device_id, pass_date ORDER BY peak_count DESC, peak_start
) = 1
