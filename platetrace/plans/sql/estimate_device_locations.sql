WITH ends AS (
    SELECT device_id AS voter, prev_device_id AS neighbour FROM legs
    UNION ALL
    SELECT prev_device_id, device_id FROM legs
),
estimates AS (
    SELECT
        voter AS device_id,
        count(*) AS votes,
        list_sort(list(x))[(count(*) + 1) // 2] AS est_x,
        list_sort(list(y))[(count(*) + 1) // 2] AS est_y
    FROM ends
    JOIN locations l ON l.device_id = neighbour
    GROUP BY voter
)
SELECT e.*, (abs(x - est_x) + abs(y - est_y)) * pi() * 6371 / 180 AS offset_km
FROM estimates e
LEFT JOIN locations USING (device_id)
