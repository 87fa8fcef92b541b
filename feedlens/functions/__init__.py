"""Column expressions for post text, timestamp strings and JSON lines."""
