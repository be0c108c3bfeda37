"""Built-in queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries that write tables accept ``out_dir`` and return the written data. If it is omitted, they
write to a new directory under ``spark.checkpoint.dir``.
"""
