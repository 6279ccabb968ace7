"""Column expressions for positions, times and text. All of them run inside the JVM."""
