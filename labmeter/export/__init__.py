"""Data export: size-limited CSV chunks, their delivery, and the sync dates that track progress."""
