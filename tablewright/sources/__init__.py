"""Storage I/O for CSV files, published tables and scratch space."""
