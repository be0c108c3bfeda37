WITH moments AS (
    SELECT
        plate, device_id, pass_time,
        count(*) AS n,
        min(ingest_time) AS ingest_time,
        date_diff('second', lag(pass_time) OVER w, pass_time) AS gap_s
    FROM sightings
    GROUP BY plate, device_id, pass_time
    WINDOW w AS (PARTITION BY plate, device_id ORDER BY pass_time)
)
SELECT
    plate,
    device_id,
    min(m.pass_time) AS pass_time,
    max(m.pass_time) AS last_time,
    sum(n)::BIGINT AS reads,
    min(ingest_time) AS first_ingest_time
FROM (
    SELECT *, count(*) FILTER (gap_s > 5) OVER w AS passing_no
    FROM moments
    WINDOW w AS (PARTITION BY plate, device_id ORDER BY pass_time)
) m
GROUP BY plate, device_id, passing_no
