WITH RECURSIVE linked AS (SELECT plate_a, plate_b FROM companions WHERE devices >= 3 AND days >= 3),
labels(plate, group_id) USING KEY (plate) AS (
    SELECT DISTINCT plate_a, plate_a FROM linked
    UNION ALL
    SELECT plate_b, min(l.group_id)
    FROM labels l
    JOIN linked ON plate_a = l.plate
    JOIN recurring.labels known ON known.plate = plate_b
    WHERE l.group_id < known.group_id
    GROUP BY plate_b
)
SELECT
    plate,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM linked WHERE plate_a = plate) AS links
FROM labels
