"""Column expressions shared by the reports; all JVM-side built-ins."""
