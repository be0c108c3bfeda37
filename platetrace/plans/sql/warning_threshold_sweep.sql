SELECT max_speed_mps, min_distance_km, count(plate) AS warnings, count(DISTINCT plate) AS plates
FROM (SELECT unnest([20, 25, 30, 35, 40, 50]) AS max_speed_mps)
CROSS JOIN (SELECT unnest([1, 2, 3, 5, 10]) AS min_distance_km)
LEFT JOIN hops ON speed_mps > max_speed_mps AND distance_km > min_distance_km
GROUP BY ALL
