"""Column expressions shared by the plans. All are built-ins that run inside the JVM."""
