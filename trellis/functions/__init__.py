"""Column expressions: time arithmetic, recodes, bins, code sets and text."""
