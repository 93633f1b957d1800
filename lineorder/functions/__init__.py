"""Column expressions for the line format."""
