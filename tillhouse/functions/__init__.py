"""Column expressions for text, timestamps, JSON and numbers. All of them run in the JVM."""
