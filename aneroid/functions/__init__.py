"""Column expressions: everything that can be said about a single row."""
