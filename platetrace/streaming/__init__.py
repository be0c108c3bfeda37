"""Structured Streaming jobs over a stream of raw passages.

Sliding flow and last sightings are streaming aggregations in Spark's state store, with one entry
per open window or per plate. The other results must handle arbitrarily late data or process each
plate's rows in order. They store their state in tables and merge each micro-batch using the batch
operators, so late rows are never dropped and skewed plates are split just as in batch jobs.
"""
