"""Column expressions shared by the operators: JSON arguments, text, money."""
