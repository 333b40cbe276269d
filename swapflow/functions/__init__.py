"""Column expressions shared by all jobs. Everything here runs in the JVM."""
