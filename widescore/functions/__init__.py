"""Column expressions and conversions between vector columns and NumPy arrays."""
