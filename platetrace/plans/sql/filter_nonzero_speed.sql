SELECT * FROM passages WHERE speed_raw IS DISTINCT FROM '0'
