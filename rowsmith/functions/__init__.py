"""Text and time expressions, and functions registered for SQL."""
