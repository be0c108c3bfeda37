SELECT
    plate,
    row_number() OVER (ORDER BY warning_days DESC, warnings DESC, plate) AS suspect_rank,
    * EXCLUDE (plate)
FROM (
    SELECT
        plate,
        count(*) AS warnings,
        count(DISTINCT pass_time::DATE) AS warning_days,
        count(DISTINCT list_sort([prev_device_id, device_id])) AS device_pairs,
        min(pass_time) AS first_warning,
        max(pass_time) AS last_warning,
        max(speed_mps) AS max_speed_mps
    FROM warnings
    GROUP BY plate
)
