"""Column expressions: all built-in Spark functions, evaluated JVM-side."""
