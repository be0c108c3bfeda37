WITH gaps AS (
    SELECT
        device_id,
        ingest_time AS silent_from,
        lead(ingest_time) OVER (PARTITION BY device_id ORDER BY ingest_time) AS resumed
    FROM (SELECT DISTINCT device_id, ingest_time FROM passages WHERE device_id IS NOT NULL)
),
silences AS (
    SELECT
        device_id,
        silent_from,
        coalesce(resumed, end_of_log) AS silent_until,
        date_diff('second', silent_from, silent_until) AS silent_s,
        resumed IS NULL AS ongoing
    FROM gaps, (SELECT max(ingest_time) AS end_of_log FROM passages)
    WHERE silent_s > 7200
)
SELECT
    *,
    (
        SELECT count(*)
        FROM usable u
        WHERE u.device_id = s.device_id AND ingest_time >= silent_until
            AND pass_time > silent_from AND pass_time < silent_until
    ) AS delivered_later
FROM silences s
