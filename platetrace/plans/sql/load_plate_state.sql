SELECT
    plate,
    CASE WHEN reject_reason IS NULL THEN pass_time END AS pass_time,
    CASE WHEN reject_reason IS NULL THEN device_id END AS device_id,
    reject_reason
FROM state_cells
