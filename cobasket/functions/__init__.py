"""Column expressions shared by readers, writers and operators."""
