WITH records AS (
    SELECT 'warning' AS store, plate, device_id, NULL AS direction, pass_time AS event_time
    FROM hops_with_state
    WHERE warns
    UNION ALL
    SELECT 'companion', plate, device_id, direction, minute FROM bucket_plates
    UNION ALL
    SELECT 'state', plate, device_id, NULL, pass_time FROM last_seen
),
verdicts AS (
    SELECT plate, last(is_cloned ORDER BY reviewed_at, review_id) AS is_cloned
    FROM plate_reviews
    WHERE plate_reviews.is_cloned IS NOT NULL
    GROUP BY plate
)
SELECT records.*, coalesce(is_cloned, false) AS held
FROM records
LEFT JOIN verdicts USING (plate)
WHERE held OR event_time >= TIMESTAMP '2024-03-01 00:00:00'
