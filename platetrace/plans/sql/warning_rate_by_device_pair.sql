SELECT
    prev_device_id,
    device_id,
    distance_km,
    count(*) AS hops,
    count(DISTINCT plate) AS plates,
    count(*) FILTER (warns) AS warnings,
    count(DISTINCT plate) FILTER (warns) AS warned_plates,
    avg(warns::INT) AS warning_rate
FROM hops
GROUP BY ALL
HAVING bool_or(warns)
