"""Column expressions for dates, money, flags and identifiers. All are native Spark expressions."""
