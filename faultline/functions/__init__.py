"""Column expressions: log fields, UTC time arithmetic and measurements."""
