"""Column expressions and value types for calendar arithmetic, name lists and cell formatting."""
