"""Column expressions: text cleaning, IDs, scoring and label rules."""
