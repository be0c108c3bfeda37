SELECT
    *,
    CASE WHEN plate NOT IN (SELECT plate FROM sightings) THEN 'kept'
        WHEN plate IN (SELECT plate FROM stored) THEN 'replaced'
        ELSE 'inserted' END AS outcome
FROM last_seen
