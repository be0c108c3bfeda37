SELECT
    scope || '_' || unit AS grain,
    CASE WHEN scope = 'device' THEN c.device_id END AS device_id,
    date_trunc(unit, pass_time) AS period_start,
    count(plate) AS vehicle_count,
    avg(speed) AS avg_speed,
    count(DISTINCT c.device_id) AS devices
FROM counted c, (VALUES ('device'), ('network')) s(scope), (VALUES ('hour'), ('day')) u(unit)
GROUP BY 1, 2, 3
