"""Data sources for passages, device files and stored state."""
