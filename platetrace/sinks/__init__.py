"""Output sinks: retry-safe Parquet tables and key/value exports."""
