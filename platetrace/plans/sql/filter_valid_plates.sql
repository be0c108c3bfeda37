SELECT * FROM passages WHERE plate NOT IN ('00000000', 'null')
