-- Common table expressions that the statements in this folder share.
typed AS (
    SELECT
        *,
        CASE WHEN regexp_matches(pass_time_raw, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND pass_time_raw NOT LIKE '0000%'
            THEN try_cast(pass_time_raw[1:19] AS TIMESTAMP) END AS pass_time,
        CASE WHEN regexp_full_match(speed_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(speed_raw AS DOUBLE))
            THEN try_cast(speed_raw AS DOUBLE) END AS speed,
        coalesce(plate NOT IN ('00000000', 'null'), false) AS has_plate
    FROM passages
),
usable AS (
    SELECT *, date_trunc('minute', pass_time) AS minute
    FROM typed
    WHERE device_id IS NOT NULL AND pass_time IS NOT NULL
),
sightings AS (SELECT * FROM usable WHERE has_plate),
counted AS (SELECT * FROM usable WHERE speed_raw IS DISTINCT FROM '0'),

location_entries AS (
    SELECT line_no, f[1] AS device_id, try_cast(f[2] AS DOUBLE) AS x, try_cast(f[3] AS DOUBLE) AS y
    FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM device_location_lines)
    WHERE f[1] <> '' AND isfinite(x) AND isfinite(y)
        AND regexp_full_match(f[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
),
name_entries AS (
    SELECT line_no, f[1] AS device_id, f[2] AS device_name
    FROM (SELECT line_no, string_split(line_text, chr(9)) AS f FROM device_name_lines)
    WHERE f[1] <> '' AND f[2] <> ''
),
locations AS (
    SELECT device_id, arg_max(x, line_no) AS x, arg_max(y, line_no) AS y
    FROM location_entries
    GROUP BY device_id
),
names AS (
    SELECT device_id, arg_max(device_name, line_no) AS device_name
    FROM name_entries
    GROUP BY device_id
),
distances AS (
    SELECT
        a.device_id AS prev_device_id,
        b.device_id,
        (abs(a.x - b.x) + abs(a.y - b.y)) * pi() * 6371 / 180 AS km
    FROM locations a, locations b
),

state_cells AS (
    SELECT
        row_key AS plate,
        CASE WHEN regexp_matches(f[2], '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND f[2] NOT LIKE '0000%'
            THEN try_cast(f[2][1:19] AS TIMESTAMP) END AS pass_time,
        f[3] AS device_id,
        CASE WHEN row_key IN ('00000000', 'null') THEN 'placeholder'
            WHEN coalesce(f[3], '') = '' THEN 'missing_field'
            WHEN pass_time IS NULL THEN 'bad_time' END AS reject_reason
    FROM (SELECT row_key, string_split(cell_value, '|') AS f FROM plate_state)
),
stored AS (SELECT plate, pass_time, device_id FROM state_cells WHERE reject_reason IS NULL),

-- A stored sighting has no ingest_time and arrives before everything in the log.
arrivals AS (
    SELECT plate, ingest_time, pass_time, device_id FROM sightings
    UNION ALL
    SELECT plate, NULL, pass_time, device_id FROM stored
),
last_seen AS (
    SELECT plate, pass_time, device_id
    FROM arrivals
    QUALIFY row_number() OVER (
        PARTITION BY plate ORDER BY ingest_time DESC NULLS LAST, pass_time DESC, device_id DESC) = 1
),
hops_with_state AS (
    SELECT
        p.*,
        coalesce(km, 0) AS distance_km,
        CASE WHEN pass_time = prev_time THEN 10000000
            ELSE abs(date_diff('second', prev_time, pass_time)) + 20 END AS gap_s,
        distance_km * 1000 / gap_s AS speed_mps,
        speed_mps > 30 AND distance_km > 3 AS warns,
        (SELECT device_name FROM names n WHERE n.device_id = p.prev_device_id) AS prev_device_name,
        (SELECT device_name FROM names n WHERE n.device_id = p.device_id) AS device_name
    FROM (
        SELECT
            *,
            lag(pass_time) OVER w AS prev_time,
            lag(device_id) OVER w AS prev_device_id,
            lag(ingest_time) OVER w IS NULL AS from_state
        FROM arrivals
        WINDOW w AS (PARTITION BY plate ORDER BY ingest_time NULLS FIRST, pass_time, device_id)
    ) p
    LEFT JOIN distances USING (prev_device_id, device_id)
    WHERE prev_time IS NOT NULL
),
hops AS (SELECT * FROM hops_with_state WHERE NOT from_state),
warnings AS (SELECT * FROM hops WHERE warns),

points AS (
    SELECT *, row_number() OVER (PARTITION BY plate ORDER BY pass_time, device_id) AS point_no
    FROM (SELECT DISTINCT plate, pass_time, device_id FROM sightings)
),
steps AS (
    SELECT
        p.*,
        q.pass_time AS prev_time,
        q.device_id AS prev_device_id,
        date_diff('second', q.pass_time, p.pass_time) AS duration_s
    FROM points p
    LEFT JOIN points q ON q.plate = p.plate AND q.point_no = p.point_no - 1
),
legs AS (SELECT * FROM steps WHERE prev_device_id <> device_id AND duration_s BETWEEN 1 AND 1800),
triples AS (
    SELECT l.prev_device_id AS a, l.device_id AS b, m.device_id AS c, m.pass_time
    FROM legs l
    JOIN legs m ON m.plate = l.plate AND m.point_no = l.point_no + 1
),
trips AS (
    SELECT
        plate,
        trip_no,
        min(pass_time) AS start_time,
        max(pass_time) AS end_time,
        arg_min(device_id, point_no) AS origin_device_id,
        arg_max(device_id, point_no) AS destination_device_id,
        count(*) AS points,
        coalesce(sum(km) FILTER (duration_s <= 1800), 0) AS distance_km
    FROM (
        SELECT
            *,
            count(*) FILTER (duration_s IS NULL OR duration_s > 1800)
                OVER (PARTITION BY plate ORDER BY point_no) AS trip_no
        FROM steps
    )
    LEFT JOIN distances USING (prev_device_id, device_id)
    GROUP BY plate, trip_no
),
road_links AS (
    SELECT
        prev_device_id AS from_device,
        device_id AS to_device,
        list_sort(list(duration_s))[(count(*) + 1) // 2] AS cost
    FROM legs
    GROUP BY ALL
    HAVING count(DISTINCT plate) >= 5
),
fastest AS (
    WITH RECURSIVE best(from_device, to_device, path) USING KEY (from_device, to_device) AS (
        SELECT from_device, to_device, [cost, 1] FROM road_links
        UNION ALL
        SELECT b.from_device, l.to_device, min([b.path[1] + l.cost, b.path[2] + 1])
        FROM best b
        JOIN road_links l ON l.from_device = b.to_device AND l.to_device <> b.from_device
        LEFT JOIN recurring.best k ON k.from_device = b.from_device AND k.to_device = l.to_device
        WHERE k.path IS NULL OR [b.path[1] + l.cost, b.path[2] + 1] < k.path
        GROUP BY b.from_device, l.to_device
    )
    SELECT from_device, to_device, path[1] AS fastest_s, path[2]::INT AS links FROM best
),

flow AS (
    SELECT device_id, minute, avg(speed) AS avg_speed, count(plate) AS vehicle_count
    FROM counted
    GROUP BY ALL
),
bucket_plates AS (SELECT DISTINCT device_id, direction, minute, plate FROM sightings),
buckets AS (
    SELECT device_id, direction, minute, list_sort(list(plate)) AS plates, count(*) AS plate_count
    FROM bucket_plates
    GROUP BY ALL
),
-- Every two plates that share a bucket, in both orders.
companions AS (
    SELECT
        a.plate AS plate_a,
        b.plate AS plate_b,
        count(*) AS buckets,
        count(DISTINCT a.device_id) AS devices,
        count(DISTINCT a.minute::DATE) AS days,
        min(a.minute) AS first_minute,
        max(a.minute) AS last_minute
    FROM bucket_plates a
    JOIN bucket_plates b ON a.device_id = b.device_id AND a.minute = b.minute
        AND a.direction IS NOT DISTINCT FROM b.direction AND a.plate <> b.plate
    GROUP BY ALL
)
