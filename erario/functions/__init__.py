"""Column expressions for money, names, dates, batch names and JSON pages (Spark built-ins only)."""
