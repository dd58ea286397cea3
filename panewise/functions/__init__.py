"""Column expressions for strict JSON parsing, UTC timestamps and exact rounding."""
