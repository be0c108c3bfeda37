SELECT
    date_trunc('minute', ingest_time) AS run_begin,
    count(*) AS passages,
    count(*) FILTER (has_plate AND device_id IS NOT NULL AND pass_time IS NOT NULL) AS sightings,
    (SELECT count(*) FROM distances) AS device_pairs
FROM typed
GROUP BY run_begin
