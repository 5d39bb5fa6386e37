"""Column expressions shared by the operators: rounding, naming rules, statistics."""
