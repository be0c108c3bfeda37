"""Models trained on the passage log. Each trains only on data available before a cutoff."""
