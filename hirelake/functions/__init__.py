"""Column expressions for job posting fields, using only Spark's built-in functions."""
