"""Column expressions used inside the operators. All are built-in Spark
expressions and so stay inside the JVM."""
