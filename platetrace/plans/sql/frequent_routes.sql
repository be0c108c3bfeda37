WITH traversals AS (
    SELECT
        a.plate,
        n AS route_length,
        [any_value(a.prev_device_id)] || list(b.device_id ORDER BY b.point_no) AS route
    FROM legs a
    CROSS JOIN (VALUES (3), (4), (5)) lengths(n)
    CROSS JOIN range(4) ahead(k)
    JOIN legs b ON b.plate = a.plate AND b.point_no = a.point_no + k AND k < n - 1
    GROUP BY a.plate, a.point_no, n
    HAVING count(*) = n - 1
)
SELECT
    route_length,
    row_number() OVER (PARTITION BY route_length ORDER BY plates DESC, traversals DESC, route)::INT
        AS route_rank,
    route,
    plates,
    traversals
FROM (
    SELECT route_length, route, count(DISTINCT plate) AS plates, count(*) AS traversals
    FROM traversals
    GROUP BY ALL
)
QUALIFY route_rank <= 100
