"""Column expressions. They keep no state, start no job and run inside the JVM."""
