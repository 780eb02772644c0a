"""Column expressions. Every function returns a native Spark ``Column``."""
