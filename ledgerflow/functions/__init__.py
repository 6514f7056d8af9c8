"""Column expressions and the vectorized address check."""
