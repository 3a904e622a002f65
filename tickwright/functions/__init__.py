"""Column expressions for timestamps, exact decimal arithmetic and strict JSON handling."""
