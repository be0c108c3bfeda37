WITH turns AS (
    SELECT
        a, b, c,
        count(*) FILTER (pass_time < '2024-03-04') AS trained,
        count(*) FILTER (pass_time >= '2024-03-04') AS tested
    FROM triples
    GROUP BY ALL
)
SELECT
    a AS prev_device_id,
    b AS device_id,
    c AS next_device_id,
    trained / nullif(sum(trained) OVER context, 0) AS probability,
    (sum(trained) OVER context)::BIGINT AS train_triples,
    (sum(tested) OVER context)::BIGINT AS test_triples,
    tested AS test_hits
FROM turns
WINDOW context AS (PARTITION BY a, b)
QUALIFY trained > 0 AND row_number() OVER (context ORDER BY trained DESC, c) = 1
