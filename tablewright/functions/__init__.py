"""Column expressions for strict casts, delimited lists, CSV parsing and JSON row images."""
