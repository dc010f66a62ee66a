"""Column expressions. All use built-in Spark functions, and none raises on bad data under ANSI mode."""
