WITH seen AS (SELECT DISTINCT plate, pass_time::DATE AS pass_date FROM sightings)
SELECT
    pass_date,
    count(*) AS plates,
    count(*) FILTER (
        plate NOT IN (SELECT plate FROM stored)
        AND NOT EXISTS (FROM seen e WHERE e.plate = s.plate AND e.pass_date < s.pass_date)
    ) AS new_plates,
    count(*) FILTER (
        EXISTS (FROM seen e WHERE e.plate = s.plate AND e.pass_date = s.pass_date - 1)
    ) AS returning_plates
FROM seen s
GROUP BY pass_date
