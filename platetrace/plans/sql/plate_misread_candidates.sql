WITH plates AS (SELECT plate, count(*) AS points FROM points GROUP BY plate),
cuts AS (
    SELECT *, left(plate, place - 1) AS head, substr(plate, place + 1) AS tail
    FROM (SELECT *, unnest(generate_series(1, length(plate))) AS place FROM plates)
)
SELECT
    r.plate,
    r.points,
    count(*) OVER (PARTITION BY r.plate) AS candidates,
    c.plate AS likely_plate,
    c.points AS likely_points,
    c.place::INT AS differs_at
FROM cuts r
JOIN cuts c USING (head, tail)
WHERE r.points <= 2 AND c.points >= 10
QUALIFY row_number() OVER (PARTITION BY r.plate ORDER BY c.points DESC, c.plate) = 1
