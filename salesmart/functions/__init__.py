"""Column expressions for exact monetary arithmetic, date IDs, and validating and casting raw strings."""
