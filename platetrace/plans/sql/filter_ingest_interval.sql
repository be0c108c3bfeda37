SELECT * FROM passages WHERE ingest_time >= '2024-02-26' AND ingest_time < '2024-03-04 08:00:00'
