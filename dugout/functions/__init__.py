"""Column expressions shared by all jobs (JVM-side, no Python UDFs)."""
