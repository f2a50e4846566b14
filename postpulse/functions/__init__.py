"""Column expressions (built-in Spark functions only) used by the operators."""
