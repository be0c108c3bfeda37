SELECT as_of, plate, pass_time, device_id
FROM (SELECT DISTINCT ingest_time::DATE + INTERVAL 1 DAY AS as_of FROM passages)
JOIN arrivals ON coalesce(ingest_time, '-infinity') < as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, plate ORDER BY ingest_time DESC NULLS LAST, pass_time DESC, device_id DESC
) = 1
