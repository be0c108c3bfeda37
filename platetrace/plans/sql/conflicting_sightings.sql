WITH located AS (SELECT * FROM points JOIN locations USING (device_id))
SELECT
    p.plate,
    p.pass_time,
    p.device_id,
    q.pass_time AS other_time,
    q.device_id AS other_device_id,
    (abs(p.x - q.x) + abs(p.y - q.y)) * pi() * 6371 / 180 AS distance_km,
    date_diff('second', q.pass_time, p.pass_time) + 20 AS gap_s,
    distance_km * 1000 / gap_s AS speed_mps
FROM located p
JOIN located q ON q.plate = p.plate AND q.point_no < p.point_no
WHERE distance_km > 3 AND distance_km * 1000 / greatest(gap_s, 20) > 30
QUALIFY row_number() OVER (PARTITION BY p.plate, p.point_no ORDER BY q.point_no DESC) = 1
