"""Column expressions using Spark's built-in functions; none depends on the session time zone."""
