"""Column expressions built from Spark's built-in functions (JVM-side, codegen-friendly),
and the small NumPy helpers that per-image Arrow passes call on executors."""
