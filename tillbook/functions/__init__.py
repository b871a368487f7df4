"""Column expressions. All use built-in Spark functions and return null on invalid input instead of failing."""
