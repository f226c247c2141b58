"""Column expression builders and executor-side NumPy kernels."""
