"""Column expressions shared by the analyses (all JVM-side built-ins)."""
