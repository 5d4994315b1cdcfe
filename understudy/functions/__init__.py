"""Column expressions for seeded random values, CSV value parsing, text markup and metrics."""
