"""Column expressions. All use Spark built-in functions, so no row leaves the JVM."""
