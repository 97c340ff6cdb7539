"""Column expressions. All are made of built-in functions, so none leaves the JVM."""
