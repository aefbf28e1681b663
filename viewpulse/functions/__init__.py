"""Column expressions used by the operators (all evaluated inside the JVM)."""
