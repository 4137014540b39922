"""Column expressions for text, times, units, JSON, HTML and coordinates."""
