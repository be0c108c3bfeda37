WITH original AS (
    SELECT device_id, arg_min(x, line_no) AS x, arg_min(y, line_no) AS y
    FROM location_entries
    GROUP BY device_id
),
rechecked AS (
    SELECT h.*, coalesce((abs(a.x - b.x) + abs(a.y - b.y)) * pi() * 6371 / 180, 0) AS old_km
    FROM hops h
    LEFT JOIN original a ON a.device_id = h.prev_device_id
    LEFT JOIN original b ON b.device_id = h.device_id
)
SELECT
    plate, prev_time, prev_device_id, pass_time, device_id,
    old_km * 1000 / gap_s AS old_speed_mps,
    speed_mps AS new_speed_mps,
    if(warns, 'added', 'withdrawn') AS outcome
FROM rechecked
WHERE warns <> (old_speed_mps > 30 AND old_km > 3)
