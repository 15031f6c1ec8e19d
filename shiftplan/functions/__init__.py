"""Column expressions shared by the roster operators."""
