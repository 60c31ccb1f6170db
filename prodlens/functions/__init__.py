"""Column-level helpers: hashing, distributions, text, calendars and ranks."""
