"""Column expressions: code normalization, tax IDs, exact money and
percentages, fiscal cycles."""
