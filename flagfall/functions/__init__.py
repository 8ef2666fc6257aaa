"""Column expressions and calendar rules shared by every layer."""
