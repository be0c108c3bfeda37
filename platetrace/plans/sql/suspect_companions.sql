SELECT
    plate_a AS plate,
    row_number() OVER (PARTITION BY plate_a ORDER BY devices DESC, buckets DESC, plate_b)::INT
        AS companion_rank,
    plate_b AS companion_plate,
    devices,
    buckets
FROM companions
WHERE plate_a IN (SELECT plate FROM warnings)
QUALIFY companion_rank <= 5
