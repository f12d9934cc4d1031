"""Column expressions. Each takes column names, returns a Column and runs inside the JVM."""
