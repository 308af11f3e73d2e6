"""Column expressions: row statistics, unit conversions, water and copper properties."""
