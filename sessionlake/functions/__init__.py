"""Column expressions: parsing of raw text, quality rules and aggregate measures."""
