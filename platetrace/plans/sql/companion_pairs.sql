SELECT * FROM companions WHERE plate_a < plate_b AND devices >= 3
