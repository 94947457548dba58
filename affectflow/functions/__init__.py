"""Column -> Column functions: text cleaning patterns and small array helpers."""
