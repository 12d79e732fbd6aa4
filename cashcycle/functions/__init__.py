"""Column expressions. All are made of built-in functions, so no row leaves the JVM."""
