"""Column expressions for numbers, dates, JSON, display formatting and rolling windows."""
