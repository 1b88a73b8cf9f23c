"""Column expressions shared by the operators: periods, parsing, bands and ids."""
