SELECT *
FROM last_seen
JOIN (SELECT plate, count(*) AS sightings FROM sightings GROUP BY plate) USING (plate)
