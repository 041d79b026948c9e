"""Column expressions and small NumPy helpers shared by the operators."""
