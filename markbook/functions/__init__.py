"""Column expressions: grades, dates, strict parsing and exact statistics. All of them run inside the JVM."""
