"""Column expressions for log text, URLs, times and shares, using only built-in Spark functions."""
