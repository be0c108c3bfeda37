WITH days AS (
    SELECT
        ingest_time::DATE::TIMESTAMP AS interval_begin,
        ingest_time::DATE + INTERVAL 1 DAY AS interval_end,
        count(*) AS passages,
        count(*) FILTER (has_plate AND device_id IS NOT NULL AND pass_time IS NOT NULL) AS sightings
    FROM typed
    GROUP BY 1, 2
),
first_flow AS (SELECT min(ingest_time) AS t FROM counted GROUP BY device_id, minute),
first_bucket AS (SELECT min(ingest_time) AS t FROM sightings GROUP BY device_id, direction, minute),
first_plate AS (SELECT min(coalesce(ingest_time, '-infinity')) AS t FROM arrivals GROUP BY plate)
SELECT
    *,
    (SELECT count(*) FROM hops_with_state WHERE warns AND ingest_time::DATE = interval_begin)
        AS warnings,
    (SELECT count(*) FROM first_flow WHERE t < interval_end) AS flow_rows,
    (SELECT count(*) FROM first_bucket WHERE t < interval_end) AS companion_buckets,
    (SELECT count(*) FROM first_plate WHERE t < interval_end) AS state_plates
FROM days
