"""Column expressions: labels, keys and exact rounding."""
