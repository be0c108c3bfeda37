WITH usual AS (
    SELECT
        b,
        count(*) AS by_middle,
        (SELECT count(*) FROM legs WHERE prev_device_id = a AND device_id = c) AS direct
    FROM triples
    WHERE a <> c
    GROUP BY a, b, c
    QUALIFY row_number() OVER (PARTITION BY a, c ORDER BY count(*) DESC, b) = 1
)
SELECT
    b AS device_id,
    sum(by_middle)::BIGINT AS seen,
    sum(direct)::BIGINT AS skipped,
    skipped / (seen + skipped) AS miss_rate
FROM usual
WHERE by_middle > direct
GROUP BY b
