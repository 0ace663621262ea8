"""Column expressions and calendar helpers shared by all operators."""
