"""Column expressions, record formats and user-defined functions."""
