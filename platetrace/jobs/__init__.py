"""Idempotent ETL jobs that keep tables up to date."""
