"""Column expressions and small image helpers used by the operators."""
