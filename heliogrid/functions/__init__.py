"""Column expressions: geometry, reading keys, calendar helpers."""
