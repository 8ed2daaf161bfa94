"""Column expressions: business time, money and calendar helpers."""
