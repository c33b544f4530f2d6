"""Column expressions, and the NumPy routines that run inside tasks."""
