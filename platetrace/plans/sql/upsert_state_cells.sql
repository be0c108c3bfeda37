SELECT plate AS row_key, concat_ws('|', plate, pass_time, device_id) AS cell_value, writes
FROM last_seen
JOIN (SELECT plate, count(*) AS writes FROM sightings GROUP BY plate) USING (plate)
UNION ALL
SELECT row_key, cell_value, 0 FROM plate_state WHERE row_key NOT IN (SELECT plate FROM sightings)
