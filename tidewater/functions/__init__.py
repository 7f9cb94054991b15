"""Column expressions shared by the operators (pure, JVM-side, codegen friendly)."""
